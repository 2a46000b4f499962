SELECT event_id, dt, list_filter(
    [if(merchant_id IS NULL, 'merchant_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
     if(amount IS NULL, 'amount', NULL), if(currency IS NULL, 'currency', NULL),
     if(payment_method IS NULL, 'payment_method', NULL), if(status IS NULL, 'status', NULL)],
    lambda name: name IS NOT NULL) AS empty_fields
FROM payment_events
WHERE len(empty_fields) > 0
