-- The claims that share their statement, phone and product type with another.
SELECT
    line_id, statement_month, normal_phone, product_type, contract_no, fee_gross,
    count(*) OVER (PARTITION BY statement_month, normal_phone, product_type) AS group_size
FROM priced_tiered_claims
JOIN normalize_phones USING (phone_number)
QUALIFY group_size > 1
