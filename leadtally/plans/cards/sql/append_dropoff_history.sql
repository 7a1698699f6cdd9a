-- The history after its backfill: the latest month comes with the second load.
SELECT
    billing_month, application_id, lead_unique_token, card_no, price,
    if(billing_month = max(billing_month) OVER (), 2, 1) AS load_no
FROM recon_dropoff
