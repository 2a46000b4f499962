SELECT * FROM event_log UNION ALL BY NAME SELECT * FROM payment_events
