-- Each cohort by the month of activation.
SELECT
    lead_month,
    coalesce(strftime(card_active_date, '%Y-%m'), 'No-activate') AS activation_month,
    count(DISTINCT lead_unique_token) AS qualified_leads,
    sum(coalesce(is_actived, 0))::BIGINT AS cards_activated
FROM cohort_members
GROUP BY lead_month, activation_month
