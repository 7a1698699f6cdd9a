-- The verdict lines of each month's and carrier's latest delivery.
SELECT *
FROM lead_feedback
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY statement_month, telco)
