-- The verdicts that repeat a lead, phone or national id in a billing month, or name a lead we never sent.
WITH checked AS (
    SELECT f.billing_month, f.line_id, f.lead_id, l.phone_number, l.details ->> '$.id_card_number' AS nid, l.sent_at
    FROM feedback_lookback f
    LEFT JOIN distinct_leads l ON l.lead_id = f.lead_id AND l.bank_code = 'birch' AND l.was_sent
), compared AS (
    SELECT
        billing_month, line_id,
        unnest(['dup_id', 'dup_phone', 'dup_nid']) AS check_name,
        lead_id,
        unnest([lead_id::TEXT, phone_number, nid]) AS shared_value
    FROM checked
)
SELECT *, count(*) OVER (PARTITION BY billing_month, check_name, shared_value) AS group_size
FROM compared
WHERE shared_value IS NOT NULL
QUALIFY group_size > 1
UNION ALL
SELECT billing_month, line_id, 'not_our_lead', lead_id, NULL, NULL
FROM checked
WHERE sent_at IS NULL
