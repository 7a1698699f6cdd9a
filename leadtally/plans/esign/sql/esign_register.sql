-- Our completed signings, the earliest once per phone and token.
SELECT
    log_id, application_id,
    lead_phone_number AS phone_number,
    lead_unique_token,
    s.created_at AS signed_at,
    strftime(timezone('UTC', s.created_at), '%Y-%m') AS signed_month,
    CASE WHEN json_valid(state_info) THEN state_info ->> '$.state_track[0].at' END AS onboarding_at
FROM application_log s
JOIN applications USING (application_id)
WHERE kind = 'esign' AND status = 'signed' AND lead_client_code = 'elm'
    AND s.created_at >= TIMESTAMPTZ '2023-05-20 00:00:00+00'
QUALIFY lead_phone_number IS NULL OR lead_unique_token IS NULL
    OR row_number() OVER (PARTITION BY lead_phone_number, lead_unique_token ORDER BY s.created_at, log_id) = 1
