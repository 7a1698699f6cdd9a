-- Each lead's loan request with the highest id.
SELECT *
FROM lead_trails
WHERE lead_id IS NOT NULL
QUALIFY loan_id = max(loan_id) OVER (PARTITION BY lead_id)
