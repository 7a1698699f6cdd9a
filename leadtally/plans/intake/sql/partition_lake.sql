-- The rows of the lead log and of the four statement tables per month.
SELECT table_name, month, count(*) AS entries
FROM (
    SELECT 'leads' AS table_name, date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS month FROM leads
    UNION ALL
    SELECT 'commission_claims', statement_month FROM commission_claims
    UNION ALL
    SELECT 'lead_feedback', statement_month FROM lead_feedback
    UNION ALL
    SELECT 'channel_claims', statement_month FROM channel_claims
    UNION ALL
    SELECT 'tiered_claims', statement_month FROM tiered_claims
)
GROUP BY ALL
