-- The claims whose band contradicted their lead.
SELECT
    line_id, statement_month, claimed_band, matched_lead_id, matched_band,
    lead_id AS final_lead_id,
    band AS final_band,
    band IS DISTINCT FROM claimed_band AS still_differs,
    coalesce(sent_date > disbursed_date, false) AS lead_after_loan,
    (price - round_even(loan_amount * if(matched_band = 'NO-SCORE', 0.012, 0.05), 4))::DECIMAL(20, 4) AS price_change
FROM repaired_commission_lines
WHERE matched_band IS DISTINCT FROM claimed_band
