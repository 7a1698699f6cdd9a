-- The contracts that differ between each delivery and the one before it.
WITH steps AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY statement_month ORDER BY delivered_at) AS previous_at
    FROM (SELECT DISTINCT statement_month, delivered_at FROM commission_claims)
    QUALIFY previous_at IS NOT NULL
), contracts AS (
    SELECT *, to_json([lead_id::JSON, to_json(sent_date), to_json(product_name), to_json(loan_amount::TEXT),
        to_json(commission::TEXT), to_json(disbursed_date)]) AS content
    FROM commission_claims
    WHERE contract_no IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY statement_month, delivered_at, contract_no)
), earlier AS (
    SELECT s.statement_month, s.delivered_at, c.contract_no, c.commission, c.content
    FROM steps s
    JOIN contracts c ON c.statement_month = s.statement_month AND c.delivered_at = s.previous_at
), later AS (
    SELECT statement_month, delivered_at, contract_no, commission, content
    FROM steps
    JOIN contracts USING (statement_month, delivered_at)
)
SELECT
    statement_month, delivered_at, contract_no,
    CASE WHEN e.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'withdrawn' ELSE 'changed' END AS change_kind,
    e.commission AS old_commission,
    l.commission AS new_commission,
    (coalesce(l.commission, 0) - coalesce(e.commission, 0))::DECIMAL(38, 4) AS commission_change
FROM earlier e
FULL JOIN later l USING (statement_month, delivered_at, contract_no)
WHERE e.content IS DISTINCT FROM l.content
