SELECT NULL::VARCHAR AS bank_reference_number, NULL::VARCHAR AS routing_details, * FROM event_log
