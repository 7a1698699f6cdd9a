-- The loans' fees under the claimed band and under the band that the score supports.
WITH banded AS (
    SELECT
        statement_month, loan_amount, fee_gross,
        if(score_band IN ('B03', 'B04', 'B05'), score_band, 'other') AS claimed_band,
        (
            SELECT coalesce(max(band), 'none')
            FROM valid_score_ranges v
            WHERE v.model_version = p.model_version AND band <> 'CC'
                AND p.effective_score >= low AND (high IS NULL OR p.effective_score <= high)
        ) AS true_band
    FROM tiered_waterfall_match
    JOIN priced_tiered_claims USING (line_id, statement_month)
    JOIN lead_profile p USING (lead_id)
    WHERE product_type = 'UPL'
)
SELECT
    statement_month, claimed_band, true_band,
    count(*) AS loans,
    sum(fee_gross) AS billed_gross,
    sum(CASE
        WHEN true_band = 'none' THEN fee_gross
        WHEN true_band = 'B03' THEN 1000000
        WHEN loan_amount IS NULL THEN 0
        WHEN true_band = 'B04' THEN if(loan_amount <= 43000000, 1400000, 1600000)
        ELSE if(loan_amount <= 65000000, 1800000, 2000000)
    END) AS repriced_gross,
    repriced_gross - billed_gross AS difference
FROM banded
GROUP BY statement_month, claimed_band, true_band
