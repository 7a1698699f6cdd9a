-- The claims whose national id is not their lead's.
SELECT
    line_id, statement_month, lead_id,
    national_id AS claim_nid,
    nid AS lead_nid,
    CASE
        WHEN match_tier = 'none' THEN 'no_lead'
        WHEN national_id IS NULL AND nid IS NULL THEN 'both_missing'
        WHEN national_id IS NULL THEN 'claim_missing'
        WHEN nid IS NULL THEN 'lead_missing'
        WHEN ltrim(national_id, '0') = ltrim(nid, '0') THEN 'leading_zeros'
        ELSE 'different'
    END AS kind
FROM tiered_waterfall_match
JOIN priced_tiered_claims USING (line_id, statement_month)
LEFT JOIN lead_profile USING (lead_id)
WHERE coalesce(national_id <> nid, true)
