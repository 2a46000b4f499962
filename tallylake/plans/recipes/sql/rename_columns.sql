SELECT transaction_id, status, amount, event_type AS last_event_type, event_timestamp AS last_updated_at FROM event_log
UNION ALL
SELECT transaction_id, status, amount, last_event_type, last_updated_at FROM transaction_state
