-- The readable claims with their listed gross fee and its net amount.
SELECT
    *,
    (CASE
        WHEN product_type = 'CC' THEN 495000
        WHEN score_band = 'B03' THEN 1000000
        WHEN loan_amount IS NULL THEN 0
        WHEN score_band = 'B04' THEN if(loan_amount <= 43000000, 1400000, 1600000)
        WHEN score_band = 'B05' THEN if(loan_amount <= 65000000, 1800000, 2000000)
        ELSE 0
    END)::DECIMAL(20, 4) AS fee_gross,
    (fee_gross / 1.1)::DECIMAL(20, 4) AS commission
FROM ingest_tiered_claims
WHERE status = 'ok'
