-- The billable loans whose fee, VAT or day count is off.
SELECT
    line_id, statement_month, lead_id,
    round_even(loanamount * if(telco = 'jade', 0.055, 0.035), 4)::DECIMAL(20, 4) AS expected_fee,
    coalesce(abs(expected_fee - fee_non_vat) >= 1, true) AS fee_differs,
    coalesce(abs(fee_vat - 1.1 * fee_non_vat) >= 1, true) AS vat_differs,
    (timezone('UTC', disburse_date)::DATE - sent_day)::INT AS own_days,
    coalesce(abs(own_days - no_of_days) > 1, true) AS days_differ
FROM billable_channel_lines
LEFT JOIN distinct_leads USING (lead_id)
WHERE fee_differs OR vat_differs OR days_differ
