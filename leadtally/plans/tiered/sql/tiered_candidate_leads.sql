-- Per statement month, each phone's latest eligible leads.
WITH runs AS (
    SELECT statement_month, timezone('UTC', max(delivered_at))::DATE AS run_day
    FROM tiered_claims
    GROUP BY statement_month
)
SELECT
    statement_month, lead_id, normal_phone, sent_date,
    if(split_part(bound_code, '_', 1) = 'CC', 'CC', 'UPL') AS offer_product,
    if(
        bank_code = 'cedar_hq'
            OR (bank_code = 'cedar' AND bound_code IN ('CC_ONE', 'CC_PLUS', 'CC_AIR', 'HQ_B3', 'HQ_B4', 'HQ_B5')),
        'HQ', 'TP'
    ) AS receiver
FROM distinct_leads
JOIN lead_profile USING (lead_id)
JOIN normalize_phones USING (phone_number)
JOIN runs ON sent_date BETWEEN run_day - 180 AND last_day(statement_month)
WHERE starts_with(bank_code, 'cedar') AND qualified AND forwarded AND sent_date > DATE '2021-12-01'
QUALIFY sent_date = max(sent_date) OVER (PARTITION BY statement_month, normal_phone)
