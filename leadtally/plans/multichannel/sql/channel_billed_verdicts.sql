-- The verdicts on leads that are billed per lead or have a billable loan.
SELECT
    *,
    'Y' AS settled_flag,
    CASE qualify_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 ELSE 2 END AS verdict_code,
    verdict_code = 0 AS overruled,
    verdict_code = 2 AS undecided
FROM feedback_lookback f
WHERE telco = 'ruby' OR EXISTS (
    SELECT 1 FROM billable_channel_lines b WHERE b.lead_id = f.lead_id AND b.statement_month = f.billing_month
)
