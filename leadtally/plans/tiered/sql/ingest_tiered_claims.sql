-- The current lines as typed claims. Dividing by 1.1 is done in whole ten-thousandths, to stay exact.
WITH cells AS (
    SELECT
        *,
        nullif(trim(dist_date, ' '), '') AS date_text,
        nullif(trim(CASE sheet WHEN 'loan' THEN disb_amt WHEN 'card' THEN card_limit END, ' '), '') AS amount_text,
        nullif(trim(CASE sheet WHEN 'loan' THEN introducer_fee WHEN 'card' THEN '495000' END, ' '), '') AS fee_text,
        '-?[0-9]{1,16}(\.[0-9]{1,4})?' AS money
    FROM current_tiered_lines
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text[1:4] <> '0000'
            THEN try_cast(date_text[1:10] AS DATE) END AS day,
        CASE WHEN regexp_full_match(amount_text, money) THEN amount_text::DECIMAL(20, 4) END AS amount,
        CASE WHEN regexp_full_match(fee_text, money) THEN fee_text::DECIMAL(20, 4) END AS fee
    FROM cells
)
SELECT
    line_id, statement_month,
    CASE
        WHEN coalesce(app_id_c, product_detail, phone_number, customer_name, national_id, score_band, dist_date,
            disb_amt, card_limit, introducer_fee) IS NULL THEN 'blank'
        WHEN sheet NOT IN ('loan', 'card') THEN 'bad_sheet'
        WHEN date_text IS NOT NULL AND day IS NULL THEN 'bad_date'
        WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        WHEN fee_text IS NOT NULL AND fee IS NULL THEN 'bad_fee'
        ELSE 'ok'
    END AS status,
    app_id_c AS contract_no,
    CASE sheet WHEN 'loan' THEN 'UPL' WHEN 'card' THEN 'CC' END AS product_type,
    product_detail, phone_number, national_id, score_band,
    day AS disbursed_date,
    if(sheet = 'card', -amount, amount) AS loan_amount,
    fee AS fee_w_vat,
    ((sign(fee) * ((abs(fee * 10000)::HUGEINT * 20 + 11) // 22))::DECIMAL(30, 0) * 0.0001)::DECIMAL(20, 4) AS fee_no_vat
FROM typed
