SELECT * EXCLUDE (dt) FROM payment_events WHERE event_id NOT IN (SELECT event_id FROM event_log)
UNION ALL BY NAME
SELECT * FROM event_log
