-- The periods that each job's day offset implies on each delivery day.
WITH delivered AS (
    SELECT 'commission' AS job, 25 AS offset_days, statement_month, delivered_at FROM commission_claims
    UNION ALL SELECT 'tiered', 40, statement_month, delivered_at FROM tiered_claims
    UNION ALL SELECT 'multichannel', 45, statement_month, delivered_at FROM channel_claims
), dated AS (
    SELECT *, timezone('UTC', delivered_at)::DATE AS run_day,
        date_trunc('month', run_day - offset_days)::DATE AS first_day
    FROM delivered
)
SELECT
    job, run_day,
    strftime(first_day, '%Y-%m') AS billing_month,
    first_day,
    last_day(first_day) AS last_day,
    strftime(first_day - INTERVAL 1 MONTH, '%Y-%m') AS previous_month,
    strftime(first_day - INTERVAL 2 MONTH, '%Y-%m') AS second_previous_month,
    strftime(first_day - INTERVAL 3 MONTH, '%Y-%m') AS cohort_month,
    strftime(first_day, '%d.%m.%Y - ') || strftime(last_day(first_day), '%d.%m.%Y') AS cycle_label,
    run_day - 180 AS lookback_start,
    count(*) AS lines,
    count(*) FILTER (statement_month NOT BETWEEN first_day AND last_day(first_day)) AS lines_off_month
FROM dated
GROUP BY job, run_day, first_day
