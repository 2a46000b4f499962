SELECT 'payment_events' AS table_name, count(*) AS row_count FROM payment_events
UNION ALL SELECT 'payment_lines', count(*) FROM payment_lines
UNION ALL SELECT 'followup_lines', count(*) FROM followup_lines
UNION ALL SELECT 'event_log', count(*) FROM event_log
UNION ALL SELECT 'transaction_state', count(*) FROM transaction_state
UNION ALL SELECT 'transaction_history', count(*) FROM transaction_history
UNION ALL SELECT 'recovered_history', count(*) FROM recovered_history
UNION ALL SELECT 'table_commits', count(*) FROM table_commits
UNION ALL SELECT 'staged_changes', count(*) FROM staged_changes
UNION ALL SELECT 'correction_requests', count(*) FROM correction_requests
UNION ALL SELECT 'taxi_trips', count(*) FROM taxi_trips
UNION ALL SELECT 'film_permits', count(*) FROM film_permits
UNION ALL SELECT 'code_commits', count(*) FROM code_commits
UNION ALL SELECT 'app_logs', count(*) FROM app_logs
