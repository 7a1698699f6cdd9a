-- Each marketing source's loan fees per month, with share, rank and running total.
WITH sources AS (
    SELECT
        strftime(statement_month, '%Y-%m') AS billing_month,
        coalesce(lead_source, 'No trail') AS lead_source,
        count(*) AS entries,
        count(DISTINCT lead_id) AS leads,
        sum(coalesce(commission, 0)) AS net_fee
    FROM loan_ledgers
    GROUP BY 1, 2
)
SELECT
    *,
    net_fee::DOUBLE / nullif(sum(net_fee) OVER (PARTITION BY billing_month), 0)::DOUBLE AS fee_share,
    (rank() OVER (PARTITION BY billing_month ORDER BY net_fee DESC))::INT AS fee_rank,
    sum(net_fee) OVER (PARTITION BY lead_source ORDER BY billing_month) AS fee_to_date
FROM sources
