-- Each unmatched claim compared with every candidate of its month.
WITH unmatched AS (
    SELECT line_id, statement_month, normal_phone, national_id
    FROM tiered_waterfall_match
    JOIN priced_tiered_claims USING (line_id, statement_month)
    WHERE match_tier = 'none'
), compared AS (
    SELECT
        u.line_id, c.lead_id, c.sent_date,
        CASE WHEN length(u.normal_phone) = length(c.normal_phone) AND u.normal_phone <> ''
            THEN levenshtein(u.normal_phone, c.normal_phone) = 1 ELSE false END AS by_phone,
        coalesce(nullif(ltrim(u.national_id, '0'), '') = ltrim(p.nid, '0'), false) AS by_nid
    FROM unmatched u
    JOIN tiered_candidate_leads c USING (statement_month)
    JOIN lead_profile p USING (lead_id)
), best AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS near
    FROM compared
    WHERE by_phone OR by_nid
    QUALIFY row_number() OVER (PARTITION BY line_id
        ORDER BY by_nid DESC, by_phone DESC, sent_date DESC, lead_id DESC) = 1
)
SELECT
    line_id, statement_month,
    coalesce(near, 0) AS near_leads,
    lead_id,
    CASE WHEN by_nid AND by_phone THEN 'both' WHEN by_nid THEN 'nid' WHEN by_phone THEN 'phone' ELSE 'none' END
        AS evidence
FROM unmatched
LEFT JOIN best USING (line_id)
