-- The consolidated ledger's totals per job and month.
WITH ledger AS (
    SELECT job, strftime(statement_month, '%Y-%m') AS billing_month, commission AS fee FROM loan_ledgers
    UNION ALL SELECT 'issued', issue_month, commission FROM recon_issued
    UNION ALL SELECT 'dropoff', billing_month, price FROM recon_dropoff
    UNION ALL SELECT 'activation', billing_month, fee_no_vat FROM recon_activation WHERE status = 'billed'
)
SELECT
    job, billing_month,
    if(job = 'activation', 'payable', 'receivable') AS direction,
    count(*) AS entries,
    sum(coalesce(fee, 0)) AS net_fee,
    round_even(net_fee * 1.1, 4)::DECIMAL(38, 4) AS gross_fee
FROM ledger
GROUP BY job, billing_month
