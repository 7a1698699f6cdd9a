-- The carrier lead ids that each application's service calls lead to.
WITH calls AS (
    SELECT application_id, CASE WHEN json_valid(result_data) THEN (result_data -> '$.id')::TEXT END AS id
    FROM application_log
    WHERE kind = 'service' AND application_id IS NOT NULL
)
SELECT application_id, max(offered_id) AS telco_lead_id, list(DISTINCT offered_id ORDER BY offered_id) AS telco_lead_ids
FROM calls
JOIN gateway_lead_ids ON request_id = try_cast(trim(id, '"') AS BIGINT)
WHERE regexp_full_match(id, '-?[0-9]+|"[0-9]+"') AND offered_id IS NOT NULL
GROUP BY application_id
