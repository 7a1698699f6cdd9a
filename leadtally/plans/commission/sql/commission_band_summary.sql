-- The billed fees per month and band, with monthly totals.
SELECT
    statement_month,
    if(grouping(product_code) = 1, 'TOTAL', 'GROUP') AS row_type,
    product_code,
    count(*) AS entries,
    sum(coalesce(loan_amount, 0)) AS loan_amount,
    sum(coalesce(commission, 0)) AS fee_no_vat,
    round_even(fee_no_vat * 1.1, 4)::DECIMAL(38, 4) AS fee_w_vat
FROM recon_commission
GROUP BY statement_month, ROLLUP (product_code)
