-- The tiered lender's ledger.
SELECT
    line_id, statement_month, contract_no, product_type,
    if(lead_id IS NULL, 'cedar', l.bank_code) AS bank_code,
    lead_id,
    l.sent_day AS batch_date,
    coalesce(l.details ->> '$.sender', 'sms') AS channel,
    if(lead_id IS NULL, score_band, l.bound_code) AS product_code,
    if(product_type = 'CC', 0, c.loan_amount)::DECIMAL(20, 4) AS loan_amount,
    disbursed_date, fee_gross, commission,
    commission::DOUBLE / nullif(c.loan_amount, 0)::DOUBLE AS fee_rate,
    CASE
        WHEN lead_id IS NULL THEN 'lead_not_found'
        WHEN product_type = offer_product THEN 'direct_sale'
        ELSE 'cross_sale'
    END AS sale_type,
    lead_source
FROM priced_tiered_claims c
JOIN tiered_waterfall_match USING (line_id, statement_month)
LEFT JOIN tiered_candidate_leads USING (statement_month, lead_id)
LEFT JOIN distinct_leads l USING (lead_id)
LEFT JOIN lead_source_attribution USING (lead_id)
