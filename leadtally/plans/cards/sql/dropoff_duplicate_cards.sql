-- The tokens, customers and cards on more than one of a month's pairs.
WITH checked AS (
    SELECT billing_month, 'token' AS check_name, lead_unique_token, NULL AS cif, NULL AS card_no,
        application_id, dropped_off
    FROM flagged_card_pairs
    UNION ALL
    SELECT billing_month, 'customer', NULL, cif, NULL, application_id, dropped_off
    FROM flagged_card_pairs
    WHERE cif IS NOT NULL
    UNION ALL
    SELECT billing_month, 'card', lead_unique_token, cif, card_no, application_id, dropped_off
    FROM flagged_card_pairs
    WHERE cif IS NOT NULL AND card_no IS NOT NULL
)
SELECT
    billing_month, check_name, lead_unique_token, cif, card_no,
    count(*) AS pairs,
    count(DISTINCT application_id) AS applications,
    count(*) FILTER (dropped_off) AS billed_pairs
FROM checked
GROUP BY ALL
HAVING count(*) > 1
