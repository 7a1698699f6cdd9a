-- The contracts on more than one row of a partner's ledger.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner, contract_no ORDER BY statement_month, line_id) AS turn
    FROM loan_ledgers
    WHERE contract_no IS NOT NULL
)
SELECT
    partner, contract_no,
    count(*) AS entries,
    count(DISTINCT statement_month) AS months,
    min(statement_month) AS first_month,
    max(statement_month) AS last_month,
    min(line_id) FILTER (turn = 1) AS first_line_id,
    sum(coalesce(commission, 0)) FILTER (turn > 1) AS excess_commission
FROM numbered
GROUP BY partner, contract_no
HAVING count(*) > 1
