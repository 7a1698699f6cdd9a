-- Issue and drop-off fees less activation costs, per lead month and carrier.
WITH amounts AS (
    SELECT
        coalesce(strftime(timezone('UTC', lead_created_at), '%Y-%m'), 'unknown') AS lead_month,
        coalesce(lead_telco_code, 'unknown') AS telco_code,
        (SELECT coalesce(sum(commission), 0) FROM recon_issued WHERE application_id = a.application_id) AS issue,
        (SELECT coalesce(sum(price), 0) FROM recon_dropoff WHERE application_id = a.application_id) AS dropoff,
        (SELECT coalesce(sum(fee_no_vat), 0)
        FROM recon_activation WHERE application_id = a.application_id) AS activation
    FROM applications a
)
SELECT
    lead_month, telco_code,
    count(*) AS applications,
    sum(issue) AS issue_fee,
    sum(dropoff) AS dropoff_fee,
    sum(activation) AS activation_cost,
    issue_fee + dropoff_fee - activation_cost AS margin,
    count(*) FILTER (issue + dropoff < activation) AS loss_making
FROM amounts
GROUP BY lead_month, telco_code
