-- One payment request per loan partner and month, spelled three digits at a time.
WITH totals AS (
    SELECT partner, statement_month, round_even(sum(coalesce(gross, 0)), 0)::HUGEINT AS total
    FROM loan_ledgers
    GROUP BY partner, statement_month
), digit_groups AS (
    SELECT
        *,
        unnest([1, 1000, 1000000, 1000000000, 1000000000000]) AS unit,
        unnest([NULL, 'nghìn', 'triệu', 'tỷ', 'nghìn tỷ']) AS unit_name
    FROM totals
), spelled AS (
    SELECT
        *,
        (abs(total) // unit % 1000)::INT AS n,
        ['một', 'hai', 'ba', 'bốn', 'năm', 'sáu', 'bảy', 'tám', 'chín'] AS digits,
        concat_ws(
            ' ',
            CASE
                WHEN n >= 100 THEN digits[n // 100] || ' trăm'
                WHEN unit = 1 AND total >= 1000 THEN 'không trăm'
                WHEN unit = 1000 AND total >= 1000000 AND n < 10 THEN 'không trăm lẻ'
            END,
            CASE
                WHEN n % 100 >= 20 THEN digits[n // 10 % 10] || ' mươi'
                WHEN n % 100 >= 10 THEN 'mười'
                WHEN n >= 100 AND n % 10 > 0 THEN 'lẻ'
            END,
            CASE
                WHEN n % 10 = 5 AND n % 100 > 10 THEN 'lăm'
                WHEN n % 10 = 1 AND n % 100 > 20 THEN 'mốt'
                WHEN n % 10 > 0 THEN digits[n % 10]
            END,
            unit_name
        ) AS words
    FROM digit_groups
)
SELECT
    partner, statement_month,
    total::DECIMAL(38, 0) AS total,
    replace(format('{:,}', total), ',', if(partner = 'cedar', '.', ',')) AS total_text,
    CASE WHEN total BETWEEN 0 AND 999999999999999
        THEN coalesce(string_agg(words, ' ' ORDER BY unit DESC) FILTER (n > 0), 'không') || ' đồng' END AS total_words
FROM spelled
GROUP BY partner, statement_month, spelled.total
