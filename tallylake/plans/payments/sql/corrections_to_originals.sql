WITH events AS ($known_events)
SELECT c.event_id, c.transaction_id, c.status, c.amount, s.event_id AS original_event_id, s.amount AS original_amount,
       (epoch_us(c.event_timestamp) - epoch_us(s.event_timestamp)) // 1000000 AS delay_seconds,
       CASE WHEN s.event_id IS NOT NULL THEN c.merchant_id IS DISTINCT FROM s.merchant_id END AS merchant_changed
FROM events AS c
LEFT JOIN (FROM events WHERE status = 'COMPLETED') AS s
       ON s.transaction_id = c.transaction_id AND s.event_timestamp <= c.event_timestamp
WHERE c.status IN ('REFUNDED', 'CHARGEBACK')
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY s.event_timestamp DESC, s.event_id DESC) = 1
