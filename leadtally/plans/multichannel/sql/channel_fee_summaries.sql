-- The four monthly fee summaries with their totals.
WITH tagged AS (
    SELECT *, 'all' AS summary, score_range AS group_value FROM recon_multichannel
    UNION ALL
    SELECT *, 'web_' || telco_code, score_range
    FROM recon_multichannel WHERE channel = 'WEB' AND telco_code IN ('ruby', 'onyx')
    UNION ALL
    SELECT *, 'jade', strftime(batch_date, '%Y-%m')
    FROM recon_multichannel WHERE channel <> 'WEB' AND telco_code = 'jade'
)
SELECT
    statement_month, summary,
    if(grouping(group_value) = 1, 'TOTAL', 'GROUP') AS row_type,
    group_value,
    count(*) AS entries,
    sum(coalesce(loan_amount, 0)) AS loan_amount,
    sum(coalesce(commission, 0)) AS fee_no_vat,
    round_even(fee_no_vat * 1.1, 4)::DECIMAL(38, 4) AS fee_w_vat
FROM tagged
GROUP BY statement_month, summary, ROLLUP (group_value)
