-- The filled lines of each month's latest delivery, marked 2 where the month was restated.
SELECT
    line_id, statement_month,
    if(deliveries > 1, 2, 1) AS publish_round,
    lead_id,
    nullif(contract_no, '') AS contract_no,
    nullif(product_name, '') AS product_name,
    loan_amount, commission, disbursed_date,
    nullif(address, '') AS address
FROM current_commission_lines
JOIN (
    SELECT statement_month, count(DISTINCT delivered_at) AS deliveries FROM commission_claims GROUP BY statement_month
) USING (statement_month)
WHERE NOT is_blank
