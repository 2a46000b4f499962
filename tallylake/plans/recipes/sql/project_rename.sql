SELECT $event_as_state FROM payment_events
