-- The issued cards that came from a carrier's offer, each with its lead.
SELECT
    issue_month, application_id,
    'elm' AS bank_code,
    m.telco_lead_id, m.lead_id, lead_source,
    lead_phone_number AS phone_number,
    i.lead_unique_token,
    timezone('UTC', lead_created_at)::DATE AS lead_created_date,
    'esms' AS channel,
    lead_product_code AS product_code,
    card_name, card_class,
    lead_telco_code AS telco_code,
    issued_date, activated_date, commission
FROM recon_issued i
JOIN applications USING (application_id)
JOIN application_lead_match m USING (application_id)
WHERE lead_source = 'SMS WITH OFFER'
