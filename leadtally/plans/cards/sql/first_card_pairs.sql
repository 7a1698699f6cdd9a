-- Each application that has a card, paired with its token's earliest cards.
SELECT *
FROM applications
JOIN (
    SELECT *
    FROM (SELECT DISTINCT * FROM cards)
    QUALIFY rank() OVER (PARTITION BY lead_unique_token ORDER BY smv_issued_at NULLS FIRST) = 1
) USING (lead_unique_token)
WHERE has_card_issued = 1
