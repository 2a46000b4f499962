SELECT dt, $event_as_state, count(DISTINCT event_id) OVER (PARTITION BY dt, transaction_id) - 1 AS superseded_events
FROM payment_events
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dt, transaction_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
