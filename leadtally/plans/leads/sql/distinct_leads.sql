-- The lead log without copies, with its JSON texts nulled where they are invalid.
SELECT
    *,
    CASE WHEN json_valid(other) THEN other END AS details,
    CASE WHEN json_valid(pre_scoring_data) THEN pre_scoring_data END AS scoring,
    timezone('UTC', sent_at)::DATE AS sent_day,
    timezone('UTC', created_at)::DATE AS created_day
FROM (SELECT DISTINCT * FROM leads)
