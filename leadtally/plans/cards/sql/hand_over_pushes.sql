-- The pushes that make an application a drop-off.
SELECT *
FROM application_log
WHERE kind = 'push' AND push_type = 'push_app' AND status = 'success'
    AND created_at >= TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND NOT regexp_matches(transaction_id, '^(success|failure):')
