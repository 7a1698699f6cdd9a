-- Null and repeated values in the ten join keys.
WITH keys AS (
    SELECT 'leads.lead_id' AS key_name, list(lead_id::TEXT) AS all_values FROM leads
    UNION ALL SELECT 'leads.phone_number', list(phone_number) FROM leads
    UNION ALL SELECT 'commission_claims.lead_id', list(lead_id::TEXT) FROM current_commission_lines
    UNION ALL SELECT 'commission_claims.contract_no', list(contract_no) FROM current_commission_lines
    UNION ALL SELECT 'lead_feedback.lead_id', list(lead_id::TEXT) FROM current_feedback_lines
    UNION ALL SELECT 'tiered_claims.app_id_c', list(app_id_c) FROM current_tiered_lines
    UNION ALL SELECT 'applications.lead_unique_token', list(lead_unique_token) FROM applications
    UNION ALL SELECT 'applications.lead_phone_number', list(lead_phone_number) FROM applications
    UNION ALL SELECT 'cards.lead_unique_token', list(lead_unique_token) FROM cards
    UNION ALL SELECT 'cards.cif', list(cif) FROM cards
), sizes AS (
    SELECT key_name, value, count(*) AS size
    FROM (SELECT key_name, unnest(all_values) AS value FROM keys)
    GROUP BY key_name, value
)
SELECT
    key_name,
    coalesce(sum(size), 0)::BIGINT AS total_rows,
    coalesce(sum(size) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_keys,
    count(value) FILTER (size > 1) AS repeated_keys,
    coalesce(sum(size) FILTER (value IS NOT NULL AND size > 1), 0)::BIGINT AS repeated_rows,
    coalesce(max(size) FILTER (value IS NOT NULL), 0) AS largest_group
FROM (SELECT key_name FROM keys)
LEFT JOIN sizes USING (key_name)
GROUP BY key_name
