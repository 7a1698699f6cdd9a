-- Each readable claim's lead, by phone and failing that by national id.
WITH claims AS (
    SELECT line_id, statement_month, normal_phone, national_id AS nid
    FROM priced_tiered_claims
    LEFT JOIN normalize_phones USING (phone_number)
), pool AS (
    SELECT c.*, p.nid FROM tiered_candidate_leads c JOIN lead_profile p USING (lead_id)
), found AS (
    SELECT line_id, 'phone' AS tier, lead_id, sent_date FROM claims JOIN pool USING (statement_month, normal_phone)
    UNION ALL
    SELECT line_id, 'nid', lead_id, sent_date FROM claims JOIN pool USING (statement_month, nid)
), best AS (
    SELECT *, count(*) OVER (PARTITION BY line_id, tier) AS in_tier
    FROM found
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY tier = 'nid', sent_date DESC, lead_id DESC) = 1
)
SELECT
    line_id, statement_month, normal_phone,
    coalesce(tier, 'none') AS match_tier,
    lead_id, sent_date,
    coalesce(in_tier, 0) AS candidates
FROM claims
LEFT JOIN best USING (line_id)
