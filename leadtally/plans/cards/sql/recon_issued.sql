-- The priced first cards of the paid classes.
SELECT
    application_id, lead_unique_token, cif, card_no,
    smv_card_category AS card_name,
    CASE WHEN contains(smv_card_category, 'SILVER') THEN 'SILVER' WHEN contains(smv_card_category,
        'GOLD') THEN 'GOLD' END
        AS card_class,
    strftime(timezone('UTC', smv_issued_at), '%Y-%m') AS issue_month,
    timezone('UTC', smv_issued_at)::DATE AS issued_date,
    timezone('UTC', smv_active_at)::DATE AS activated_date,
    CASE
        WHEN contains(mkt_channel, 'WITH OFFER') THEN 'SMS WITH OFFER'
        WHEN contains(mkt_channel, 'WITHOUT OFFER') THEN 'SMS WITHOUT OFFER'
        WHEN mkt_channel IS NOT NULL THEN 'DIGITAL'
    END AS lead_source,
    telco_lead_id,
    900000::DECIMAL(20, 4) AS commission
FROM first_card_pairs
LEFT JOIN carrier_id_bridge USING (application_id)
WHERE coalesce(utm_campaign <> 'referral01', true) AND card_class IS NOT NULL AND smv_issued_at IS NOT NULL
