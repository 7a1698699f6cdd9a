-- Every id that a service call, an offer or a forward holds in its JSON.
WITH documents_read AS (
    SELECT 'service_calls' AS kind, log_id, application_id, result_data AS body, '$.id' AS path
    FROM application_log
    WHERE application_log.kind = 'service' AND application_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gateway_offers' AS kind, request_id, offer_result AS body, '$.other.lead_id' AS path
    FROM gateway_requests
    UNION ALL BY NAME
    SELECT 'gateway_forwards' AS kind, request_id, client_code, created_at, downstream_param AS body, '$.lead_id' AS path
    FROM gateway_requests
    WHERE request_type = 'forward_lead'
), ids AS (
    SELECT *, CASE WHEN json_valid(body) THEN (body -> path)::TEXT END AS spelled,
        try_cast(trim(spelled, '"') AS BIGINT) AS id
    FROM documents_read
)
SELECT kind, log_id, application_id, if(kind = 'service_calls', id, request_id) AS request_id,
    if(kind = 'service_calls', NULL, id) AS telco_lead_id, client_code, created_at
FROM ids
WHERE regexp_full_match(spelled, '-?[0-9]+|"[0-9]+"') AND id IS NOT NULL
