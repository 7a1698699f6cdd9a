-- The candidates whose token is not excluded.
SELECT *
FROM cohort_candidates
ANTI JOIN cohort_exclusions USING (lead_unique_token)
