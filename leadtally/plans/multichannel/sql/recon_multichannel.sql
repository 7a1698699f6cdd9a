-- The multichannel lender's ledger of loans and of leads.
WITH entries AS (
    SELECT 'loan' AS basis, line_id, statement_month, lead_id, loanamount, disburse_date, fee_non_vat
    FROM billable_channel_lines
    UNION ALL
    SELECT 'lead', max(line_id), billing_month, lead_id, NULL, NULL, NULL
    FROM feedback_lookback f
    WHERE telco = 'ruby' AND NOT EXISTS (
        SELECT 1 FROM billable_channel_lines b WHERE b.lead_id = f.lead_id AND b.statement_month = f.billing_month
    )
    GROUP BY billing_month, lead_id
)
SELECT
    basis, line_id, statement_month, lead_id,
    sent_date AS batch_date,
    channel, sender, product_code,
    coalesce(r.score_range, 'other') AS score_range,
    telco_code,
    loanamount AS loan_amount,
    timezone('UTC', disburse_date)::DATE AS disbursed_date,
    (CASE telco_code WHEN 'jade' THEN 0.055 WHEN 'onyx' THEN 0.035 END)::DECIMAL(9, 6) AS fee_rate,
    (CASE
        WHEN sender = 'JADE' OR (sender = 'WEB' AND r.score_range = 'no_score') THEN fee_non_vat
        WHEN sender = 'RUBY' AND r.score_range = '[600-629]' THEN 184000
        WHEN sender = 'RUBY' AND r.score_range = '[630+]' THEN 280000
        WHEN sender = 'WEB' AND r.score_range = '[581-600]' THEN 140000
        WHEN sender = 'WEB' AND r.score_range IN ('[600-629]', '[630+]') THEN 168000
        ELSE 0
    END)::DECIMAL(20, 4) AS commission,
    lead_source
FROM entries
LEFT JOIN channel_lead_ranges r USING (lead_id)
LEFT JOIN lead_source_attribution USING (lead_id)
