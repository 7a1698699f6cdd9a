-- The carrier's offer applications that were not activated after their cohort was settled.
SELECT
    *,
    strftime(timezone('UTC', lead_created_at), '%Y-%m') AS lead_month,
    strftime(timezone('UTC', lead_created_at) + INTERVAL 3 MONTH, '%Y-%m') AS billing_month
FROM applications
WHERE lead_telco_code = 'onyx' AND sms_offer_check = 'GET_SMS_OFFER' AND lead_created_at IS NOT NULL
    AND (card_active_date IS NULL OR strftime(card_active_date, '%Y-%m') <= billing_month)
