-- Each transaction's delivery with the newest event.
SELECT * FROM payment_events
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC, dt DESC) = 1
