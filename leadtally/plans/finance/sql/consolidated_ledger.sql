-- The rows of all six billing jobs in one layout, each with its lead and that lead's marketing source.
WITH loan_entries AS (
    SELECT
        'commission' AS job, statement_month, 'alder' AS partner, line_id, lead_id, contract_no,
        disbursed_date AS converted_on, loan_amount, commission AS net_fee, fee_level::DOUBLE AS fee_rate,
        'alder' AS bank_code, batch_date, channel, product_code, telco_code
    FROM recon_commission
    UNION ALL
    SELECT 'multichannel', statement_month, 'birch', line_id, lead_id, NULL, disbursed_date, loan_amount, commission,
        fee_rate, 'birch', batch_date, channel, product_code, telco_code
    FROM recon_multichannel
    UNION ALL
    SELECT 'tiered', statement_month, 'cedar', line_id, lead_id, contract_no, disbursed_date,
        if(product_type = 'UPL', loan_amount, NULL), commission, if(product_type = 'UPL', fee_rate, NULL),
        t.bank_code, batch_date, channel, product_code, telco_code
    FROM recon_tiered t
    LEFT JOIN distinct_leads USING (lead_id)
), card_entries AS (
    SELECT
        'issued' AS job, issue_month AS billing_month, 'elm' AS partner, application_id, card_no,
        issued_date AS converted_on, commission AS net_fee
    FROM recon_issued
    UNION ALL
    SELECT 'dropoff', billing_month, 'elm', application_id, card_no, timezone('UTC', smv_issued_at)::DATE, price
    FROM recon_dropoff
    UNION ALL
    SELECT 'activation', billing_month, telco_code, application_id, NULL, card_active_date, fee_no_vat
    FROM recon_activation
    WHERE status = 'billed'
), all_entries AS (
    SELECT *, strftime(statement_month, '%Y-%m') AS billing_month FROM loan_entries
    UNION ALL BY NAME
    SELECT
        c.*, lead_id, 'elm' AS bank_code, timezone('UTC', lead_created_at)::DATE AS batch_date, mkt_channel AS channel,
        lead_product_code AS product_code, lead_telco_code AS telco_code
    FROM card_entries c
    JOIN applications USING (application_id)
    JOIN application_lead_match USING (application_id)
)
SELECT
    job, billing_month, if(job = 'activation', 'payable', 'receivable') AS direction, partner, line_id, application_id,
    lead_id, contract_no, card_no, converted_on, loan_amount, net_fee, fee_rate, bank_code, batch_date, channel,
    product_code, telco_code, lead_source
FROM all_entries
LEFT JOIN lead_source_attribution USING (lead_id)
