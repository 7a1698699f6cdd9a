-- The national ids that were sent to the lender more than once.
WITH sent AS (
    SELECT *, details ->> '$.id_card_number' AS nid,
        strftime(timezone('UTC', sent_at), '%Y-%m-%d %H:%M:%S') AS sent_text
    FROM distinct_leads
    WHERE bank_code = 'birch' AND was_sent
)
SELECT
    nid,
    count(*) AS num_sent,
    min(sent_at) AS earliest_sent,
    max(sent_at) AS recent_sent,
    string_agg(DISTINCT sent_text, ',' ORDER BY sent_text) AS sent_times,
    (12 * (year(max(sent_day)) - year(min(sent_day))) + month(max(sent_day)) - month(min(sent_day)))::INT AS month_diff
FROM sent
WHERE nid IS NOT NULL
GROUP BY nid
HAVING count(*) > 1
