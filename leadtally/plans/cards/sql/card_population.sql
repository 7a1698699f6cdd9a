-- The cards under review in each month that has an activation or an approval.
SELECT
    strftime(month, '%Y-%m') AS billing_month,
    application_id,
    coalesce(is_actived = 1 AND date_trunc('month', card_active_date) BETWEEN month - INTERVAL 3 MONTH AND month, false)
        AS by_activation,
    coalesce(date_trunc('month', uw_approved_date) = month - INTERVAL 3 MONTH, false) AS by_approval,
    card_active_date, uw_approved_date
FROM applications
JOIN (
    SELECT DISTINCT date_trunc('month', unnest([card_active_date, uw_approved_date])) AS month FROM applications
) ON month IS NOT NULL
WHERE by_activation OR by_approval
