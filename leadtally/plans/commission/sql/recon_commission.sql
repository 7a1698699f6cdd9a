-- The commission lender's ledger.
SELECT
    line_id, statement_month, contract_no, product_name, lead_id, phone_number, sent_date AS batch_date, channel,
    band AS product_code, telco_code, loan_amount, disbursed_date, fee_level, price, commission, lead_source
FROM repaired_commission_lines
LEFT JOIN lead_source_attribution USING (lead_id)
