-- The marketing source of each lead with a trail.
SELECT t.lead_id, t.loan_id, h.rule_id, coalesce(h.label, 'Others') AS lead_source
FROM latest_trails t
LEFT JOIN source_rule_hits h ON h.lead_id = t.lead_id AND h.rule_id = h.winner
