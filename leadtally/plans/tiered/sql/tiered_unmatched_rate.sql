-- Per month, the claims by match tier and the gate on those without a lead.
SELECT
    statement_month,
    count(*) AS claims,
    count(*) FILTER (match_tier = 'phone') AS by_phone,
    count(*) FILTER (match_tier = 'nid') AS by_nid,
    count(*) FILTER (match_tier = 'none') AS unmatched,
    100 * unmatched / claims AS unmatched_pct,
    20 * unmatched < claims AS passes,
    sum(if(match_tier = 'none', fee_gross, 0)) AS unmatched_fee
FROM tiered_waterfall_match
JOIN priced_tiered_claims USING (line_id, statement_month)
GROUP BY statement_month
