-- Per month, the activated cards without a carrier id and the phones that repeat.
WITH checked AS (
    SELECT
        billing_month, lead_phone_number,
        b.telco_lead_id AS bridged_id,
        r.telco_lead_id AS final_id,
        count(lead_phone_number) OVER (PARTITION BY billing_month, lead_phone_number) > 1 AS repeated
    FROM recon_activation r
    JOIN applications USING (application_id)
    LEFT JOIN carrier_id_bridge b USING (application_id)
)
SELECT
    billing_month,
    count(*) AS cards,
    count(*) - count(bridged_id) AS missing_carrier_ids,
    count(*) - count(final_id) AS missing_after_lead_match,
    count(DISTINCT lead_phone_number) FILTER (repeated) AS repeated_phones,
    count(*) FILTER (repeated) AS cards_on_repeated_phones
FROM checked
GROUP BY billing_month
