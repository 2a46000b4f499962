SELECT * REPLACE ('REFUNDED' AS status, TIMESTAMPTZ '2026-01-01 06:00:00+00' AS last_updated_at)
FROM transaction_state SEMI JOIN correction_requests USING (transaction_id)
UNION ALL
SELECT * FROM transaction_state ANTI JOIN correction_requests USING (transaction_id)
