-- Sent leads followed to billing, per month, lender, carrier and channel.
SELECT
    strftime(sent_day, '%Y-%m') AS sent_month,
    bank_code,
    coalesce(telco_code, 'unknown') AS telco_code,
    coalesce(channel, 'unknown') AS channel,
    count(*) AS sent,
    count(*) FILTER (qualified) AS qualified,
    count(earned) AS billed,
    sum(coalesce(earned, 0)) AS net_fee,
    billed / sent AS billed_rate,
    net_fee::DOUBLE / sent AS fee_per_lead
FROM distinct_leads
JOIN lead_profile USING (lead_id)
LEFT JOIN (SELECT lead_id, sum(coalesce(commission, 0)) AS earned FROM loan_ledgers GROUP BY lead_id) USING (lead_id)
WHERE was_sent AND sent_at IS NOT NULL AND (bank_code IN ('alder', 'birch') OR starts_with(bank_code, 'cedar'))
GROUP BY 1, 2, 3, 4
