-- The billed drop-offs.
SELECT
    billing_month, application_id, lead_unique_token, cif, card_no, smv_card_category, smv_issued_at,
    if(contains(mkt_channel, 'SMS'), mkt_channel, 'DIGITAL') AS mkt_channel,
    has_card_active,
    240000::DECIMAL(20, 4) AS price
FROM flagged_card_pairs
WHERE dropped_off
