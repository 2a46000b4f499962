SELECT $event_as_state FROM ($newest_deliveries)
