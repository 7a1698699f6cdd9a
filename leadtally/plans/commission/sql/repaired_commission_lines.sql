-- The matched claim lines, each with the lead it names and the lead it is priced on.
WITH own AS (
    SELECT
        l.lead_id, l.phone_number, l.telco_code, p.sent_date, p.channel,
        CASE
            WHEN p.effective_score < 0 THEN 'NO-SCORE'
            WHEN p.effective_score < 550 THEN 're-check'
            WHEN p.effective_score < 586 THEN 'VT60'
            WHEN p.effective_score < 626 THEN 'VT47'
            WHEN p.effective_score >= 626 THEN 'VT37'
        END AS band,
        first_value(l.lead_id) OVER (PARTITION BY l.phone_number ORDER BY p.sent_date DESC, l.lead_id DESC) AS latest_id
    FROM distinct_leads l
    JOIN lead_profile p USING (lead_id)
    WHERE l.bank_code = 'alder' AND l.sent_at IS NOT NULL
), claims AS (
    SELECT *, if(product_name IN ('LG37', 'LG47', 'LG60'), 'VT' || product_name[3:4], 'NO-SCORE') AS claimed_band
    FROM current_commission_lines
    WHERE NOT is_repeat
)
SELECT
    c.* EXCLUDE (lead_id, sent_date),
    m.lead_id AS matched_lead_id, m.band AS matched_band, m.phone_number, m.telco_code,
    f.lead_id, f.band, f.sent_date, f.channel,
    if(f.band = 'NO-SCORE', 0.012, 0.05)::DECIMAL(9, 6) AS fee_level,
    round_even(c.loan_amount * fee_level, 4)::DECIMAL(20, 4) AS price
FROM claims c
JOIN own m ON m.lead_id = c.lead_id AND m.sent_date = c.sent_date
JOIN own f ON f.lead_id = if(m.band = c.claimed_band OR m.phone_number IS NULL, m.lead_id, m.latest_id)
