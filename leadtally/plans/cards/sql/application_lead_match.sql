-- Each application's own lead.
SELECT
    a.application_id,
    if(b.telco_lead_id IS NULL, 'phone', 'id_and_phone') AS match_key,
    coalesce(b.telco_lead_id, l.telco_lead_id) AS telco_lead_id,
    l.lead_id
FROM applications a
LEFT JOIN carrier_id_bridge b USING (application_id)
LEFT JOIN (SELECT * FROM leads WHERE bank_code = 'elm') l
    ON l.phone_number = a.lead_phone_number AND (b.telco_lead_id IS NULL OR l.telco_lead_id = b.telco_lead_id)
QUALIFY row_number() OVER (PARTITION BY a.application_id ORDER BY l.created_at DESC NULLS LAST, l.lead_id DESC) = 1
