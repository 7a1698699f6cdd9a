-- The current verdicts by kind, per month, carrier and channel.
SELECT
    statement_month, telco,
    coalesce(r.channel, 'unknown') AS channel,
    count(*) AS lines,
    count(DISTINCT lead_id) AS leads,
    count(*) FILTER (qualify_flag = 'Y') AS accepted,
    count(*) FILTER (qualify_flag = 'N') AS rejected,
    count(*) FILTER (coalesce(qualify_flag, '') NOT IN ('Y', 'N')) AS undecided,
    count(*) FILTER (reason = 'Seen before') AS seen_before,
    accepted / nullif(accepted + rejected, 0) AS acceptance_rate
FROM current_feedback_lines
LEFT JOIN channel_lead_ranges r USING (lead_id)
WHERE lead_id IS NOT NULL
GROUP BY statement_month, telco, r.channel
