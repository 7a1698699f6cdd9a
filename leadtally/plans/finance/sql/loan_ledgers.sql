-- The three loan partners' ledgers, stacked.
SELECT 'commission' AS job, 'alder' AS partner, line_id, statement_month, lead_id, contract_no, disbursed_date,
    commission, commission * 1.1 AS gross, lead_source
FROM recon_commission
UNION ALL
SELECT 'multichannel', 'birch', line_id, statement_month, lead_id, NULL, disbursed_date,
    commission, commission * 1.1, lead_source
FROM recon_multichannel
UNION ALL
SELECT 'tiered', 'cedar', line_id, statement_month, lead_id, contract_no, disbursed_date,
    commission, fee_gross, lead_source
FROM recon_tiered
