-- The numbered statements per month and sender route, each with its total.
WITH routed AS (
    SELECT
        *,
        CASE
            WHEN sender = 'JADE' THEN 'jade_sms'
            WHEN sender = 'WEB' AND telco_code IN ('ruby', 'onyx') THEN 'web_' || telco_code
            ELSE 'unrouted'
        END AS route
    FROM recon_multichannel
)
SELECT
    statement_month, route,
    row_number() OVER (PARTITION BY statement_month, route ORDER BY lead_id, line_id) AS row_no,
    'DETAIL' AS row_type,
    lead_id, batch_date,
    loan_amount::DECIMAL(38, 4) AS loan_amount,
    disbursed_date,
    commission::DECIMAL(38, 4) AS fee_no_vat,
    round_even(commission * 1.1, 4)::DECIMAL(38, 4) AS fee_with_vat
FROM routed
UNION ALL
SELECT
    statement_month, route, count(*) + 1, 'TOTAL', NULL, NULL,
    round_even(sum(coalesce(loan_amount, 0)), 0)::DECIMAL(38, 4),
    NULL,
    round_even(sum(coalesce(commission, 0)), 0)::DECIMAL(38, 4),
    round_even(sum(coalesce(commission, 0)) * 1.1, 0)::DECIMAL(38, 4)
FROM routed
GROUP BY statement_month, route
