-- Billed cards times the unit price per carrier, cycle and lead month, with totals.
SELECT
    telco_code, billing_month,
    if(grouping(a.lead_month) = 1, 'TOTAL', coalesce(a.lead_month, 'unknown')) AS lead_month,
    cycle_active,
    count(*) AS total_cards,
    (total_cards * if(telco_code = 'jade', 300000, 450000))::DECIMAL(38, 4) AS fee_no_vat,
    (total_cards * if(telco_code = 'jade', 330000, 495000))::DECIMAL(38, 4) AS fee_w_vat
FROM recon_activation a
WHERE status = 'billed'
GROUP BY telco_code, billing_month, cycle_active, ROLLUP (a.lead_month)
