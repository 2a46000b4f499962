SELECT * FROM event_log
UNION ALL
SELECT * EXCLUDE (bank_reference_number, routing_details, dt) FROM payment_events
