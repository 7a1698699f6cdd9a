-- Per carrier, the offer applications that have each identifier at each stage.
WITH carriers AS (
    SELECT
        coalesce(lead_telco_code, 'unknown') AS telco_code,
        count(*) AS total_rows,
        count(lead_unique_token) AS tokens,
        count(lead_phone_number) AS phones,
        count(b.telco_lead_id) AS bridged_ids,
        count(m.telco_lead_id) AS matched_ids,
        count(m.lead_id) AS matched_leads
    FROM applications
    LEFT JOIN carrier_id_bridge b USING (application_id)
    JOIN application_lead_match m USING (application_id)
    WHERE sms_offer_check = 'GET_SMS_OFFER'
    GROUP BY 1
), counts AS (
    SELECT telco_code, unnest(['raw', 'bridged', 'matched']) AS stage, 'lead_unique_token' AS column_name, total_rows,
        tokens AS filled
    FROM carriers
    UNION ALL SELECT telco_code, unnest(['raw', 'bridged', 'matched']), 'lead_phone_number', total_rows, phones
    FROM carriers
    UNION ALL SELECT telco_code, 'bridged', 'telco_lead_id', total_rows, bridged_ids FROM carriers
    UNION ALL SELECT telco_code, 'matched', 'telco_lead_id', total_rows, matched_ids FROM carriers
    UNION ALL SELECT telco_code, 'matched', 'lead_id', total_rows, matched_leads FROM carriers
)
SELECT *, filled / total_rows AS filled_share
FROM counts
