-- The lines of each month's latest delivery.
SELECT *
FROM tiered_claims
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY statement_month)
