-- The lines of each month's latest delivery.
SELECT
    *,
    lead_id IS NULL AND sent_date IS NULL AND contract_no IS NULL AND product_name IS NULL AND loan_amount IS NULL
        AND commission IS NULL AND disbursed_date IS NULL AND address IS NULL AS is_blank,
    line_id > min(line_id) OVER (
        PARTITION BY statement_month, delivered_at, lead_id, sent_date, contract_no, product_name, loan_amount,
            commission, disbursed_date, address
    ) AS is_repeat
FROM commission_claims
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY statement_month)
