-- For each match by phone, the leads sent on the same day as the one that won, where there are several.
WITH rivals AS (
    SELECT 'cedar' AS partner, statement_month, normal_phone AS phone, c.sent_date, c.lead_id, m.lead_id AS winner
    FROM tiered_waterfall_match m
    JOIN tiered_candidate_leads c USING (statement_month, normal_phone)
    WHERE match_tier = 'phone'
    UNION ALL
    SELECT 'alder', statement_month, phone_number, sent_date, l.lead_id, m.lead_id
    FROM repaired_commission_lines m
    JOIN distinct_leads l USING (phone_number)
    WHERE matched_band IS DISTINCT FROM claimed_band AND bank_code = 'alder' AND sent_day = sent_date
)
SELECT
    partner, statement_month, phone, sent_date, lead_id,
    lead_id = winner AS chosen,
    count(*) AS claims,
    count(*) OVER (PARTITION BY partner, statement_month, phone) AS group_size
FROM rivals
GROUP BY partner, statement_month, phone, sent_date, lead_id, winner
QUALIFY group_size > 1
