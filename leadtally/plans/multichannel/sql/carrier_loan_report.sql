-- The carrier's monthly extract of billed leads.
SELECT
    basis, line_id,
    last_day(statement_month) AS report_date,
    lead_id::TEXT AS phone_number,
    batch_date AS received_date,
    score_range,
    'jade' AS telco_source,
    last_day(statement_month) AS qualified_date,
    qualified::INT AS qualified,
    NULL::INT AS old_qualified,
    'Loan paid out' AS reason,
    'unchanged' AS change_qualified_reason,
    lead_id,
    trunc(loan_amount)::BIGINT AS loan_amount,
    disbursed_date
FROM recon_multichannel
JOIN lead_profile USING (lead_id)
WHERE telco_code = 'jade' AND product_code IN ('BR01', 'BR02', 'BR03')
