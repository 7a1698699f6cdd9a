-- Fees per month, receiver and product type, with monthly totals.
SELECT
    statement_month,
    if(grouping(receiver) = 1, 'TOTAL', 'GROUP') AS row_type,
    receiver, product_type,
    count(*) AS claims,
    sum(t.fee_gross) AS fee_gross,
    ((((sum(t.fee_gross) * 10000)::HUGEINT * 20 + 11) // 22)::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4) AS fee_net
FROM recon_tiered t
LEFT JOIN tiered_candidate_leads USING (statement_month, lead_id)
GROUP BY GROUPING SETS ((statement_month, receiver, product_type), (statement_month))
