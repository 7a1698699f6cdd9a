-- The conversions with another partner's conversion on the same phone in the thirty days before.
WITH converted AS (
    SELECT partner, line_id, lead_id, normal_phone, disbursed_date
    FROM loan_ledgers
    JOIN distinct_leads USING (lead_id)
    JOIN normalize_phones USING (phone_number)
)
SELECT
    c.*,
    count(*) AS neighbours,
    count(DISTINCT n.partner)::INT AS other_partners,
    min(c.disbursed_date - n.disbursed_date)::INT AS days_since_nearest
FROM converted c
JOIN converted n
    ON n.normal_phone = c.normal_phone AND n.partner <> c.partner
        AND c.disbursed_date - n.disbursed_date BETWEEN 0 AND 30
GROUP BY ALL
