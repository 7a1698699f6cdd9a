-- The numbered appendices per month and product route, with their three footers.
WITH routes AS (
    SELECT match_text AS product_name, outcome
    FROM rule_book
    WHERE rule_set = 'product_route'
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY match_text)
), routed AS (
    SELECT *, coalesce(outcome, 'unrouted') AS route
    FROM recon_commission
    LEFT JOIN routes USING (product_name)
)
SELECT
    statement_month, route,
    row_number() OVER (PARTITION BY statement_month, route ORDER BY line_id) AS row_no,
    'DETAIL' AS row_type,
    line_id, batch_date, product_name, contract_no,
    commission::DECIMAL(38, 4) AS amount
FROM routed
UNION ALL BY NAME
SELECT
    statement_month, route,
    count(*) + unnest([1, 2, 3]) AS row_no,
    unnest(['TOTAL', 'VAT', 'TOTAL AFTER VAT']) AS row_type,
    round_even(sum(coalesce(commission, 0)) * unnest([1.0, 0.1, 1.1]), 0)::DECIMAL(38, 4) AS amount
FROM routed
GROUP BY statement_month, route
