SELECT coalesce(e.transaction_id, s.transaction_id) AS transaction_id,
       CASE WHEN s.transaction_id IS NULL THEN 'missing_in_state'
            WHEN e.transaction_id IS NULL THEN 'missing_in_log' ELSE 'differs' END AS finding,
       event_id AS log_event_id, e.status AS log_status, e.amount AS log_amount, event_timestamp AS log_time,
       s.status AS state_status, s.amount AS state_amount, last_updated_at AS state_time
FROM ($last_logged_events) AS e FULL JOIN transaction_state AS s ON e.transaction_id = s.transaction_id
WHERE finding <> 'differs' OR e.status IS DISTINCT FROM s.status OR e.amount IS DISTINCT FROM s.amount
   OR event_timestamp IS DISTINCT FROM last_updated_at
