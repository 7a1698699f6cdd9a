-- Every delivery of the four statement tables.
WITH envelopes AS (
    SELECT 'commission_claims' AS table_name, statement_month, 'all' AS telco, delivered_at, line_id,
        coalesce(lead_id::TEXT, sent_date::TEXT, contract_no, product_name, loan_amount::TEXT, commission::TEXT,
            disbursed_date::TEXT, address) AS any_cell
    FROM commission_claims
    UNION ALL
    SELECT 'lead_feedback', statement_month, telco, delivered_at, line_id,
        coalesce(lead_id::TEXT, qualify_flag, duplicate_data, reason, submit_data)
    FROM lead_feedback
    UNION ALL
    SELECT 'channel_claims', statement_month, telco, delivered_at, line_id,
        coalesce(lead_id::TEXT, phone_number, no_of_days::TEXT, loanamount::TEXT, disburse_date::TEXT,
            fee_non_vat::TEXT,
            fee_vat::TEXT)
    FROM channel_claims
    UNION ALL
    SELECT 'tiered_claims', statement_month, 'all', delivered_at, line_id,
        coalesce(app_id_c, product_detail, phone_number, customer_name, national_id, score_band, dist_date, disb_amt,
            card_limit, introducer_fee)
    FROM tiered_claims
), deliveries AS (
    SELECT table_name, statement_month, telco, delivered_at,
        count(*) AS lines, count(*) - count(any_cell) AS blank_lines, min(line_id) AS first_line
    FROM envelopes
    GROUP BY ALL
)
SELECT
    table_name, statement_month, telco, delivered_at,
    (row_number() OVER (statement ORDER BY delivered_at))::INT AS version_no,
    delivered_at = max(delivered_at) OVER statement AS is_current,
    lines, blank_lines,
    first_line > min(first_line) OVER (statement ORDER BY delivered_at DESC) AS landed_late
FROM deliveries
WINDOW statement AS (PARTITION BY table_name, statement_month, telco)
