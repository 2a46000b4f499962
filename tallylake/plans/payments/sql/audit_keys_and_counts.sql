WITH names(table_name) AS (VALUES ('payment_events'), ('event_log'), ('transaction_state'), ('staged_changes')),
keyed AS (
    SELECT 'payment_events' AS table_name, event_id AS id, '' AS scope FROM payment_events
    UNION ALL SELECT 'event_log', event_id, '' FROM event_log
    UNION ALL SELECT 'transaction_state', transaction_id, '' FROM transaction_state
    UNION ALL SELECT 'staged_changes', transaction_id, stage_id FROM staged_changes
), counted AS (SELECT table_name, id IS NOT NULL AND scope IS NOT NULL AS whole, count(*) AS n FROM keyed GROUP BY 1, id, scope)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
       row_count - null_key_rows - distinct_keys AS surplus_rows, row_count = distinct_keys AS passed
FROM names LEFT JOIN counted USING (table_name)
GROUP BY table_name
