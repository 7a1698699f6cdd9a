-- Each month's first cards and the drop-offs among them.
SELECT
    billing_month,
    count(*) AS cards,
    count(*) FILTER (has_card_active = 1) AS active_cards,
    count(*) FILTER (dropped_off) AS dropoffs,
    count(*) FILTER (dropped_off AND has_card_active = 1) AS active_dropoffs,
    (dropoffs * 240000)::DECIMAL(38, 4) AS fee
FROM flagged_card_pairs
GROUP BY billing_month
