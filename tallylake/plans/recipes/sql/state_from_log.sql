-- The state that the log implies.
SELECT $event_as_state
FROM (SELECT *, NULL::VARCHAR AS bank_reference_number, NULL::VARCHAR AS routing_details FROM ($last_logged_events))
