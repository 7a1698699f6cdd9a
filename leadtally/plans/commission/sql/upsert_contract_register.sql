-- Each contract's newest line, and whether no delivery in force lists the contract.
SELECT
    contract_no, line_id, statement_month, delivered_at,
    min(delivered_at) OVER (PARTITION BY contract_no) AS first_delivered_at,
    lead_id, loan_amount, commission,
    NOT EXISTS (SELECT 1 FROM current_commission_lines k WHERE k.contract_no = c.contract_no) AS withdrawn
FROM commission_claims c
WHERE contract_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY delivered_at DESC, line_id DESC) = 1
