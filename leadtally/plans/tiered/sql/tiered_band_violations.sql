-- The claims whose lead's score is outside the claimed band.
SELECT
    line_id, statement_month, lead_id, model_version,
    band AS checked_band,
    effective_score,
    if(effective_score < low, 'below', 'above') AS direction
FROM tiered_waterfall_match
JOIN priced_tiered_claims USING (line_id, statement_month)
JOIN lead_profile USING (lead_id)
JOIN valid_score_ranges USING (model_version)
WHERE if(product_type = 'CC', band = 'CC', band = score_band AND band <> 'CC')
    AND (effective_score < low OR effective_score > high)
