-- One row per lead, with its JSON fields, channel, sender and scoring model.
WITH fields AS (
    SELECT
        *,
        CASE
            WHEN (details ->> '$.sender') IS NULL AND (details ->> '$.channel') IS NULL THEN 'sms'
            WHEN (details ->> '$.sender') IN ('sms', 'web', 'agent') THEN details ->> '$.sender'
        END AS channel
    FROM distinct_leads
)
SELECT
    lead_id,
    coalesce(score, CASE WHEN regexp_matches(score_range, '^[0-9]{3}') THEN score_range[1:3]::INT END)
        AS effective_score,
    details ->> '$.province' AS province,
    details ->> '$.id_card_number' AS nid,
    coalesce((details ->> '$.recycled') = 'true', false) AS recycled,
    coalesce((scoring ->> '$.is_qualified') = 'true', false) AS qualified,
    coalesce(was_sent, false) AND send_info IS NOT NULL AS forwarded,
    channel,
    CASE
        WHEN channel = 'web' THEN 'WEB'
        WHEN channel = 'sms' AND telco_code IN ('ruby', 'jade') THEN upper(telco_code)
        ELSE 're-check'
    END AS sender,
    CASE
        WHEN created_day IS NULL THEN 'NA'
        WHEN created_day < DATE '2020-01-10' THEN 'V2'
        WHEN created_day <= DATE '2022-05-11' THEN 'V3'
        ELSE 'V4'
    END AS model_version,
    sent_day AS sent_date
FROM fields
