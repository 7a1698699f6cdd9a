-- Fees per month and product type, with totals. Dividing by 1.1 is done in whole ten-thousandths, to stay exact.
WITH sums AS (
    SELECT
        statement_month,
        coalesce(product_type, 'TOTAL') AS product_type,
        count(*) AS claims,
        sum(fee_gross) AS listed,
        sum(coalesce(fee_w_vat, 0)) AS claimed
    FROM priced_tiered_claims
    GROUP BY statement_month, ROLLUP (product_type)
)
SELECT
    statement_month, product_type, claims,
    listed AS fee_gross,
    ((((listed * 10000)::HUGEINT * 20 + 11) // 22)::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4) AS fee_net,
    claimed AS claimed_gross,
    ((sign(claimed) * ((abs(claimed * 10000)::HUGEINT * 20 + 11) // 22))::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4)
        AS claimed_net,
    listed::DOUBLE / claims AS mean_fee_gross
FROM sums
