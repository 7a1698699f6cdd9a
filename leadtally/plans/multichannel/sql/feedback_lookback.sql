-- The verdicts behind each billing month.
SELECT
    m.billing_month, f.line_id, f.statement_month,
    date_diff('month', date_trunc('month', f.statement_month), date_trunc('month', m.billing_month))::INT
        AS months_back,
    f.telco, f.lead_id, f.qualify_flag, f.reason
FROM (SELECT statement_month AS billing_month FROM lead_feedback UNION SELECT statement_month FROM channel_claims) m
JOIN current_feedback_lines f ON f.lead_id IS NOT NULL
WHERE (f.telco IN ('jade', 'onyx') AND months_back BETWEEN 0 AND 2)
    OR (f.telco = 'ruby' AND f.qualify_flag = 'Y' AND f.statement_month = m.billing_month)
