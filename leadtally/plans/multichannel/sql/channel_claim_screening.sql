-- Whether each current loan line can be billed.
SELECT
    line_id, statement_month, telco, lead_id, no_of_days, fee_non_vat,
    CASE
        WHEN lead_id IS NULL THEN 'no_lead_id'
        WHEN telco NOT IN ('jade', 'onyx') THEN 'no_terms'
        WHEN no_of_days IS NULL OR isnan(no_of_days) THEN 'no_days'
        WHEN (telco = 'jade' AND no_of_days > 90.5) OR (telco = 'onyx' AND no_of_days >= 61) THEN 'too_late'
        WHEN NOT EXISTS (
            SELECT 1 FROM feedback_lookback f WHERE f.lead_id = c.lead_id AND f.billing_month = c.statement_month
        ) THEN 'no_feedback'
        ELSE 'billable'
    END AS status
FROM current_channel_lines c
