-- Issued cards by month, source and class, without and with the channel group.
SELECT
    if(grouping(mkt_channel_group) = 1, 'by_source', 'by_channel') AS summary,
    issue_month, lead_source, card_class,
    mkt_channel_group AS channel_group,
    count(*) AS issued,
    sum(coalesce(has_card_active, 0))::BIGINT AS active,
    sum(commission) AS commission
FROM recon_issued
JOIN applications USING (application_id)
GROUP BY issue_month, lead_source, card_class, ROLLUP (mkt_channel_group)
