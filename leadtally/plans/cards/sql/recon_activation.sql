-- The carriers' fee for each activated offer card.
SELECT
    application_id,
    strftime(card_active_date, '%Y-%m') AS billing_month,
    strftime(card_active_date, '01.%m.%Y - ') || strftime(last_day(card_active_date), '%d.%m.%Y') AS cycle_active,
    lead_telco_code AS telco_code,
    lead_unique_token, telco_lead_id, lead_id,
    strftime(timezone('UTC', lead_created_at), '%Y-%m') AS lead_month,
    card_active_date,
    CASE
        WHEN lead_telco_code IN ('ruby', 'jade') THEN 'billed'
        WHEN lead_telco_code = 'onyx' THEN if(forwarded_id IS NULL, 'unconfirmed', 'billed')
        ELSE 'unrouted'
    END AS status,
    if(status = 'billed' AND is_actived = 1, if(lead_telco_code = 'jade', 300000, 450000), 0)::DECIMAL(20, 4)
        AS fee_no_vat,
    (fee_no_vat * 1.1)::DECIMAL(20, 4) AS fee_w_vat
FROM applications
JOIN application_lead_match USING (application_id)
LEFT JOIN (SELECT DISTINCT forwarded_id FROM gateway_lead_ids) ON forwarded_id = telco_lead_id
WHERE sms_offer_check = 'GET_SMS_OFFER' AND card_active_date IS NOT NULL
    AND (is_actived = 1 OR date_trunc('month', uw_approved_date) + INTERVAL 3 MONTH = date_trunc('month',
        card_active_date))
