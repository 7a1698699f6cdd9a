-- Four counts of leads and verdicts by their mix.
WITH latest_ever AS (
    SELECT
        statement_month,
        if(split_part(bound_code, '_', 1) = 'CC', 'CC', 'UPL') AS offer_product,
        if(
            bank_code = 'cedar_hq'
                OR (bank_code = 'cedar' AND bound_code IN ('CC_ONE', 'CC_PLUS', 'CC_AIR', 'HQ_B3', 'HQ_B4', 'HQ_B5')),
            'HQ', 'TP'
        ) AS receiver
    FROM distinct_leads
    JOIN lead_profile USING (lead_id)
    JOIN normalize_phones USING (phone_number)
    JOIN (SELECT DISTINCT statement_month FROM tiered_claims) ON sent_date <= last_day(statement_month)
    WHERE starts_with(bank_code, 'cedar') AND qualified AND forwarded AND sent_date > DATE '2021-12-01'
    QUALIFY sent_date = max(sent_date) OVER (PARTITION BY statement_month, normal_phone)
), counted AS (
    SELECT 'sent' AS check_name, sent_date, sender, telco_code, product_code FROM channel_lead_ranges
    UNION ALL BY NAME
    SELECT 'reported' AS check_name, billing_month AS billed, sent_date, sender, telco_code, product_code
    FROM feedback_lookback
    LEFT JOIN channel_lead_ranges USING (lead_id)
    UNION ALL BY NAME
    SELECT 'submitted' AS check_name, billing_month AS billed, f.telco AS telco_code, submit_data
    FROM feedback_lookback f
    JOIN lead_feedback USING (line_id)
    WHERE months_back = 0
    UNION ALL BY NAME
    SELECT 'candidates' AS check_name, statement_month AS billed, offer_product, receiver FROM latest_ever
)
SELECT
    check_name, strftime(billed, '%Y-%m') AS billing_month, strftime(sent_date, '%Y-%m') AS batch_month,
    sender, telco_code, product_code, submit_data, offer_product, receiver, count(*) AS entries
FROM counted
GROUP BY ALL
