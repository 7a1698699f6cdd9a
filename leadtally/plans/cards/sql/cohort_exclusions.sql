-- The tokens that an eligibility rule removes from the cohorts.
WITH lists AS (
    SELECT
        coalesce(list(match_text) FILTER (rule_set = 'served_province'), []) AS provinces,
        coalesce(list(match_text) FILTER (rule_set = 'served_district'), []) AS districts,
        coalesce(list(match_text) FILTER (rule_set = 'cash_job'), []) AS cash_jobs,
        coalesce(list(match_text) FILTER (rule_set = 'barred_job'), []) AS barred_jobs
    FROM rule_book
), findings AS (
    SELECT
        lead_unique_token,
        unnest([
            if(age < 21 OR age > 64, 'age', NULL),
            if(NOT list_contains(provinces, current_province)
                AND NOT list_contains(districts, current_district), 'area', NULL),
            if(contains(verdict_group, 'cic'), 'bureau', NULL),
            if(list_contains(cash_jobs, current_job) AND salary_payment_type = 'Cash', 'cash', NULL),
            if(list_contains(barred_jobs, current_job), 'job', NULL),
            if(career = 'Not working', 'unemployed', NULL)
        ]) AS reason
    FROM applications, lists
    WHERE lead_telco_code = 'onyx' AND lead_unique_token IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2022-09-01 00:00:00+00'
)
SELECT
    lead_unique_token,
    list(DISTINCT reason ORDER BY reason) AS reasons,
    coalesce(lead_unique_token IN (SELECT lead_unique_token
    FROM cohort_candidates WHERE is_actived = 1), false) AS activated
FROM findings
WHERE reason IS NOT NULL
GROUP BY lead_unique_token
