-- The claim lines that reach no ledger, with the reason.
SELECT
    c.line_id, c.statement_month, c.lead_id, c.contract_no, c.commission,
    CASE
        WHEN c.lead_id IS NULL THEN 'no_lead_id'
        WHEN l.lead_id IS NULL THEN 'unknown_lead'
        WHEN l.bank_code IS DISTINCT FROM 'alder' THEN 'other_lender'
        WHEN l.sent_at IS NULL THEN 'no_send_time'
        WHEN c.sent_date IS NULL THEN 'no_sent_date'
        ELSE 'date_differs'
    END AS reason,
    CASE WHEN reason = 'date_differs' THEN (c.sent_date - l.sent_day)::INT END AS days_off
FROM current_commission_lines c
LEFT JOIN distinct_leads l ON l.lead_id = c.lead_id
WHERE NOT c.is_blank AND NOT c.is_repeat AND c.line_id NOT IN (SELECT line_id FROM repaired_commission_lines)
