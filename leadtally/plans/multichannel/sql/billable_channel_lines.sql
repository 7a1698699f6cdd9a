-- The loan lines that pass the screening, with all their cells.
SELECT *
FROM channel_claims
WHERE line_id IN (SELECT line_id FROM channel_claim_screening WHERE status = 'billable')
