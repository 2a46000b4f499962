-- The select list that turns an event into a state row.
transaction_id, merchant_id, customer_id, amount, currency, payment_method, status,
event_type AS last_event_type, event_timestamp AS last_updated_at, bank_reference_number, routing_details
