-- Every lead, with the latest lead that its phone sent to the same lender.
WITH profiles AS (
    SELECT lead_id, phone_number, bank_code, sent_date, effective_score, channel
    FROM lead_profile JOIN distinct_leads USING (lead_id)
), latest AS (
    SELECT phone_number, bank_code,
        lead_id AS latest_lead_id, sent_date AS latest_sent_date, effective_score AS latest_effective_score
    FROM profiles
    WHERE sent_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phone_number, bank_code ORDER BY sent_date DESC, lead_id DESC) = 1
)
SELECT * FROM profiles LEFT JOIN latest USING (phone_number, bank_code)
