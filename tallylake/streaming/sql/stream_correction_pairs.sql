SELECT DISTINCT transaction_id, s.event_id AS completed_event_id, s.event_timestamp AS completed_at,
       c.event_id AS correction_event_id, c.event_timestamp AS corrected_at, c.status AS correction_status
FROM payment_events AS s JOIN payment_events AS c USING (transaction_id)
WHERE s.status = 'COMPLETED' AND c.status IN ('REFUNDED', 'CHARGEBACK', 'FAILED')
  AND epoch_us(c.event_timestamp) - epoch_us(s.event_timestamp) BETWEEN 0 AND 72 * 3600e6
