-- The per-lead and per-amount invoices, with subtotal, VAT and total.
WITH items AS (
    SELECT
        statement_month,
        if(telco_code = 'ruby', 'per_lead', 'per_amount') AS scheme,
        score_range AS item,
        if(telco_code = 'ruby', count(*), NULL) AS quantity,
        (CASE
            WHEN telco_code = 'ruby' AND score_range = '[581-600]' THEN 140000
            WHEN telco_code = 'ruby' AND score_range IN ('[600-629]', '[630+]') THEN 168000
        END)::DECIMAL(20, 4) AS unit_price,
        if(telco_code = 'onyx', sum(coalesce(loan_amount, 0)), NULL) AS loan_amount,
        if(telco_code = 'onyx' AND score_range = 'no_score', 0.035, NULL)::DECIMAL(9, 6) AS rate,
        sum(coalesce(commission, 0)) AS fee
    FROM recon_multichannel
    WHERE sender = 'WEB' AND telco_code IN ('ruby', 'onyx')
    GROUP BY statement_month, telco_code, score_range
), sums AS (
    SELECT statement_month, scheme, sum(fee) AS net, round_even(net * 0.1, 4)::DECIMAL(38, 4) AS tax
    FROM items
    GROUP BY statement_month, scheme
)
SELECT * FROM items
UNION ALL BY NAME
SELECT statement_month, scheme, unnest(['SUBTOTAL', 'VAT', 'TOTAL']) AS item, unnest([net, tax, net + tax]) AS fee
FROM sums
