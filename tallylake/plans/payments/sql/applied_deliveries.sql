-- The delivery that decides each transaction when days are loaded in order.
SELECT * FROM payment_events
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, event_timestamp DESC NULLS LAST, event_id DESC) = 1
