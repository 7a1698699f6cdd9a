-- Our signings per month and status, with their distinct and repeated tokens.
WITH ours AS (
    SELECT
        strftime(timezone('UTC', s.created_at), '%Y-%m') AS signed_month,
        status, lead_unique_token,
        count(*) OVER (PARTITION BY signed_month, status, lead_unique_token) AS of_token
    FROM application_log s
    JOIN applications USING (application_id)
    WHERE kind = 'esign' AND lead_client_code = 'elm' AND s.created_at >= TIMESTAMPTZ '2023-05-20 00:00:00+00'
)
SELECT
    signed_month, status,
    count(*) AS signings,
    count(DISTINCT lead_unique_token) AS tokens,
    count(DISTINCT lead_unique_token) FILTER (of_token > 1) AS repeated_tokens
FROM ours
GROUP BY signed_month, status
