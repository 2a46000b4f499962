SELECT DISTINCT merchant_id FROM payment_events
