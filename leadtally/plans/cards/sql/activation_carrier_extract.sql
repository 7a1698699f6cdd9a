-- One carrier's activated cards, with the token in place of the phone.
SELECT
    telco_lead_id AS lead_id,
    r.lead_unique_token AS phone_number,
    telco_code,
    timezone('UTC', lead_created_at)::DATE AS lead_created_date,
    r.card_active_date, fee_no_vat, fee_w_vat
FROM recon_activation r
JOIN applications USING (application_id)
WHERE telco_code = 'jade'
