-- Every known phone with its longest old prefix replaced.
WITH rewritten AS (
    SELECT
        p.phone_number,
        coalesce(r.outcome, '') || substr(p.phone_number, coalesce(length(r.match_text), 0) + 1) AS normal_phone,
        r.rule_id
    FROM (SELECT phone_number FROM leads UNION SELECT phone_number FROM tiered_claims) p
    LEFT JOIN rule_book r ON r.rule_set = 'phone_prefix' AND starts_with(p.phone_number, r.match_text)
    WHERE p.phone_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.phone_number ORDER BY length(r.match_text) DESC, r.rule_id) = 1
)
SELECT *, count(*) OVER (PARTITION BY normal_phone) AS spellings
FROM rewritten
