-- Per month, the share of claims that are a person's further products.
WITH claims AS (
    SELECT
        statement_month, normal_phone, national_id,
        count(*) OVER (PARTITION BY statement_month, normal_phone, national_id) AS own_lines
    FROM priced_tiered_claims
    JOIN normalize_phones USING (phone_number)
    WHERE national_id IS NOT NULL
)
SELECT
    statement_month,
    count(*) AS claims,
    count(DISTINCT (normal_phone, national_id)) AS people,
    count(*) FILTER (own_lines > 1) AS repeated_claims,
    repeated_claims / 2 AS cross_sales,
    100 * cross_sales / count(*) AS cross_sell_pct
FROM claims
GROUP BY statement_month
