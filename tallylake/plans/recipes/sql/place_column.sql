SELECT * EXCLUDE (status, bank_reference_number, routing_details, dt), bank_reference_number, routing_details, status
FROM (FROM event_log UNION ALL BY NAME FROM payment_events)
