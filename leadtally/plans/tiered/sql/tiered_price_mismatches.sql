-- The loans whose claimed gross fee is not the listed one.
SELECT
    line_id, statement_month, contract_no, score_band, loan_amount, fee_w_vat, fee_gross,
    (fee_gross - fee_w_vat)::DECIMAL(38, 4) AS difference
FROM priced_tiered_claims
WHERE product_type = 'UPL' AND (fee_w_vat IS NULL OR fee_w_vat <> fee_gross)
