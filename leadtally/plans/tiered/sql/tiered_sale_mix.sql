-- The ledger by month, kind of sale, channel and product type.
SELECT
    statement_month, sale_type, channel, product_type,
    count(*) AS claims,
    sum(fee_gross) AS fee_gross,
    sum(commission) AS commission
FROM recon_tiered
GROUP BY statement_month, sale_type, channel, product_type
