-- How many leads each marketing rule matches and wins, and which rule takes most of the others.
WITH counts AS (
    SELECT r.rule_id, count(h.lead_id) AS matched, count(*) FILTER (h.winner = r.rule_id) AS won
    FROM rule_book r
    LEFT JOIN source_rule_hits h USING (rule_id)
    WHERE r.rule_set = 'lead_source'
    GROUP BY r.rule_id
), rivals AS (
    SELECT rule_id, winner AS shadowed_by
    FROM source_rule_hits
    WHERE winner <> rule_id
    GROUP BY rule_id, winner
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, winner) = 1
)
SELECT *, CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'live' END AS verdict
FROM counts
LEFT JOIN rivals USING (rule_id)
