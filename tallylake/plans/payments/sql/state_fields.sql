-- The ten columns of a state row besides its key.
merchant_id, customer_id, amount, currency, payment_method, status,
last_event_type, last_updated_at, bank_reference_number, routing_details
