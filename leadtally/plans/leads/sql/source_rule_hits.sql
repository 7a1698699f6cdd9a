-- Every pair of a lead and a marketing rule that its trail matches, with the rule that wins the lead.
WITH tested AS (
    SELECT
        t.lead_id,
        r.*,
        CASE r.field_name
            WHEN 'signup_source' THEN t.signup_source
            WHEN 'utm_source' THEN t.utm_source
            WHEN 'utm_campaign' THEN t.utm_campaign
        END AS tag
    FROM latest_trails t
    JOIN rule_book r ON r.rule_set = 'lead_source'
)
SELECT lead_id, rule_id, coalesce(outcome, tag) AS label, min(rule_id) OVER (PARTITION BY lead_id) AS winner
FROM tested
WHERE CASE match_kind
    WHEN 'equals' THEN tag = match_text
    WHEN 'prefix' THEN starts_with(tag, match_text)
    WHEN 'contains' THEN contains(tag, match_text)
END
