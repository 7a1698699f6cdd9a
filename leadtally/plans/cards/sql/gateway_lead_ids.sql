-- The gateway's requests with the carrier lead ids in their JSON. An id is an integer or a quoted run of digits.
WITH fields AS (
    SELECT
        *,
        CASE WHEN json_valid(offer_result) THEN (offer_result -> '$.other.lead_id')::TEXT END AS offered,
        CASE WHEN json_valid(downstream_param) THEN (downstream_param -> '$.lead_id')::TEXT END AS forwarded
    FROM gateway_requests
)
SELECT
    request_id, created_at,
    CASE WHEN regexp_full_match(offered, '-?[0-9]+|"[0-9]+"') THEN try_cast(trim(offered, '"') AS BIGINT) END
        AS offered_id,
    CASE WHEN regexp_full_match(forwarded, '-?[0-9]+|"[0-9]+"') AND client_code = 'elm'
        AND request_type = 'forward_lead'
        THEN try_cast(trim(forwarded, '"') AS BIGINT) END AS forwarded_id
FROM fields
