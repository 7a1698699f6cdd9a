-- The fate of every delivered claim line, counted.
WITH fates AS (
    SELECT
        'commission_claims' AS table_name,
        c.statement_month,
        CASE
            WHEN k.line_id IS NULL THEN 'superseded'
            WHEN k.is_blank THEN 'blank'
            WHEN k.is_repeat THEN 'repeat'
            WHEN c.line_id IN (SELECT line_id FROM recon_commission) THEN 'billed'
            ELSE 'unmatched'
        END AS fate
    FROM commission_claims c
    LEFT JOIN current_commission_lines k ON k.line_id = c.line_id
    UNION ALL
    SELECT 'channel_claims', c.statement_month, if(s.status = 'billable', 'billed', coalesce(s.status, 'superseded'))
    FROM channel_claims c
    LEFT JOIN channel_claim_screening s USING (line_id)
    UNION ALL
    SELECT
        'tiered_claims',
        c.statement_month,
        if(i.status = 'ok', if(m.lead_id IS NULL, 'billed_without_lead', 'billed'), coalesce(i.status, 'superseded'))
    FROM tiered_claims c
    LEFT JOIN ingest_tiered_claims i USING (line_id)
    LEFT JOIN tiered_waterfall_match m USING (line_id)
)
SELECT table_name, statement_month, fate, count(*) AS lines
FROM fates
GROUP BY ALL
