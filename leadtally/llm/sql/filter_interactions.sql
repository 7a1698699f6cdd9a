WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
patterns AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures
    GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
chains AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails
    FROM patterns, chains, range(1, 6) AS numbers(step)
),
fates AS (
    SELECT *, coalesce(min(step) FILTER (fails) OVER (PARTITION BY part, failed, filter_order), 6) AS removed_at
    FROM steps
),
audit AS (
    SELECT part, filter_order, step::INT AS step,
        sum(if(removed_at > step, docs, 0))::BIGINT AS kept,
        sum(if(removed_at = step, docs, 0))::BIGINT AS removed,
        sum(if(fails AND removed_at < step, docs, 0))::BIGINT AS redundant,
        sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step, good, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step, toxic, 0))::BIGINT AS toxic_lost,
        letter
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM audit
