-- The lender's sent leads, classified as its price list needs.
WITH sent AS (
    SELECT *, details ->> '$.sender' AS from_field, details ->> '$.channel' AS via_field
    FROM distinct_leads
    WHERE bank_code = 'birch' AND was_sent
)
SELECT
    lead_id, telco_code,
    sent_day AS sent_date,
    if(telco_code = 'jade' AND score = 650, 'BR02', bound_code) AS product_code,
    CASE
        WHEN from_field = 'sms' OR (from_field IS NULL AND via_field IS NULL) THEN 'SMS'
        WHEN from_field = 'cold_call' THEN 'ColdCall'
        WHEN via_field IN ('sms', 'web_sms') THEN upper(via_field)
        WHEN from_field IN ('web', 'agent') AND via_field IS NULL THEN upper(from_field)
        ELSE 'NOT_NULL'
    END AS channel,
    CASE
        WHEN channel = 'WEB' THEN 'WEB'
        WHEN channel = 'SMS' AND telco_code IN ('ruby', 'jade') THEN upper(telco_code)
        ELSE 'other'
    END AS sender,
    CASE
        WHEN sender = 'JADE' AND score >= 650 THEN '[650+]'
        WHEN sender = 'JADE' AND score >= 631 THEN '[631-649]'
        WHEN sender = 'JADE' AND score >= 601 THEN '[601-630]'
        WHEN sender = 'WEB' AND score >= 630 THEN '[630+]'
        WHEN sender = 'WEB' AND score >= 600 THEN '[600-629]'
        WHEN sender = 'WEB' AND score >= 581 THEN '[581-600]'
        WHEN sender = 'WEB' AND product_code = 'BR00' THEN 'no_score'
        WHEN sender = 'RUBY' AND product_code = 'BR01' THEN '[600-629]'
        WHEN sender = 'RUBY' AND product_code = 'BR02' THEN '[630+]'
        ELSE 'other'
    END AS score_range,
    CASE product_code
        WHEN 'BR00' THEN 'No Score' WHEN 'BR01' THEN 'Medium' WHEN 'BR02' THEN 'High score' WHEN 'BR03' THEN 'Low'
        ELSE 'other'
    END AS score_group
FROM sent
