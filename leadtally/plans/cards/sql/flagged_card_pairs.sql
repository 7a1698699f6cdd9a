-- The pairs of an application and a first card, with their billing month and whether the application dropped off.
SELECT
    *,
    strftime(timezone('UTC', first_card_issued_at), '%Y-%m') AS billing_month,
    EXISTS (SELECT 1 FROM hand_over_pushes h WHERE h.application_id = p.application_id) AS dropped_off
FROM first_card_pairs p
WHERE first_card_issued_at IS NOT NULL
