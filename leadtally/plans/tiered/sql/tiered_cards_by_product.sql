-- The readable cards per month and product, with the agreed fee and the mean of what the lender wrote.
SELECT
    c.statement_month, c.product_detail,
    count(*) AS cards,
    avg(fee_w_vat) AS mean_claimed_fee,
    avg(fee_gross) AS mean_fee_gross,
    avg(CASE WHEN regexp_full_match(introducer_fee, ' *-?[0-9]{1,16}(\.[0-9]{1,4})? *')
        THEN introducer_fee::DECIMAL(20, 4) END) AS mean_written_fee
FROM priced_tiered_claims c
JOIN tiered_claims USING (line_id)
WHERE product_type = 'CC'
GROUP BY ALL
