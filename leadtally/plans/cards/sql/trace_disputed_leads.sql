-- The requests and leads behind each carrier id that found no lead.
WITH disputed AS (
    SELECT DISTINCT telco_lead_id AS disputed_id
    FROM application_lead_match
    JOIN applications USING (application_id)
    WHERE match_key = 'id_and_phone' AND lead_id IS NULL AND lead_telco_code = 'onyx'
        AND sms_offer_check = 'GET_SMS_OFFER'
)
SELECT
    disputed_id, request_id, lead_id,
    CASE WHEN request_id IS NULL THEN 'no_request' WHEN lead_id IS NULL THEN 'no_lead' ELSE 'found' END AS outcome,
    g.created_at AS requested_at,
    phone_number, was_sent,
    sent_day AS sent_date
FROM disputed
LEFT JOIN gateway_lead_ids g ON g.forwarded_id = disputed_id
LEFT JOIN distinct_leads l ON l.telco_lead_id = request_id AND l.bank_code = 'elm' AND l.telco_code = 'onyx'
