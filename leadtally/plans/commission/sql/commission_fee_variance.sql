-- Recomputed against claimed fees per month, band and product, with monthly totals.
SELECT
    statement_month,
    if(grouping(product_code) = 1, 'TOTAL', 'GROUP') AS row_type,
    product_code,
    product_name,
    count(*) AS claims,
    sum(coalesce(loan_amount, 0)) AS loan_amount,
    sum(coalesce(price, 0)) AS fee_recomputed,
    sum(coalesce(commission, 0)) AS fee_claimed,
    round_even(fee_claimed * 1.1, 4)::DECIMAL(38, 4) AS fee_claimed_gross,
    fee_recomputed - fee_claimed AS variance
FROM recon_commission
GROUP BY GROUPING SETS ((statement_month, product_code, product_name), (statement_month))
