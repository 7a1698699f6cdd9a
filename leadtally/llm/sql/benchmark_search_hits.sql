WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
uses AS (
    SELECT kind, id, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
        count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS written
        FROM texts
    )
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM uses WHERE kind = 'document'),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings),
lengths AS (
    SELECT doc_id, 100 - 90 + (90 * sum(tf)::BIGINT * n_docs) // n_terms AS m
    FROM postings, corpus
    GROUP BY doc_id, n_docs, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, n_docs
),
scores AS (
    SELECT asked.id AS item_id, doc_id,
        sum(w * ((1000000000 * postings.tf) // (1000 * postings.tf + 8 * m)))::BIGINT AS score
    FROM uses AS asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    WHERE asked.kind = 'item'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
