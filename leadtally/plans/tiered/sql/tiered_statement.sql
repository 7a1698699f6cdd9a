-- The printable statements per month and product type.
WITH numbered AS (
    SELECT
        statement_month, product_type,
        row_number() OVER (PARTITION BY statement_month, product_type ORDER BY line_id) AS row_no,
        'DETAIL' AS row_type,
        contract_no, product_detail,
        strftime(disbursed_date, '%d-%m-%Y') AS disbursed_text,
        round_even(fee_gross * 100, 0)::BIGINT AS gross_cents,
        round_even(commission * 100, 0)::BIGINT AS net_cents
    FROM priced_tiered_claims
    UNION ALL
    SELECT
        statement_month, product_type, count(*) + 1, 'TOTAL', NULL, NULL, NULL,
        round_even(sum(fee_gross) * 100, 0)::BIGINT,
        round_even(sum(commission) * 100, 0)::BIGINT
    FROM priced_tiered_claims
    GROUP BY statement_month, product_type
)
SELECT
    * EXCLUDE (gross_cents, net_cents),
    replace(format('{:,}', gross_cents // 100), ',', '.') || format(',{:02}', gross_cents % 100) AS gross_text,
    replace(format('{:,}', net_cents // 100), ',', '.') || format(',{:02}', net_cents % 100) AS net_text
FROM numbered
