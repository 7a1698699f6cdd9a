-- Each cohort's activation rate.
SELECT
    lead_month, billing_month,
    count(DISTINCT lead_unique_token) AS qualified_leads,
    sum(coalesce(is_actived, 0))::BIGINT AS cards_activated,
    cards_activated / nullif(qualified_leads, 0) AS activation_rate
FROM cohort_members
GROUP BY lead_month, billing_month
