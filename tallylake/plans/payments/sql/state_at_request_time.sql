WITH chosen AS (
    SELECT request_id, transaction_id, requested_at,
           (SELECT max(batch_id) FROM transaction_history
            WHERE transaction_id = r.transaction_id AND loaded_at <= r.requested_at) AS batch_id
    FROM correction_requests AS r
)
SELECT request_id, c.transaction_id, requested_at, h.op IS NOT NULL AS found, h.batch_id, merchant_id, status, amount
FROM chosen AS c
LEFT JOIN transaction_history AS h ON h.transaction_id = c.transaction_id AND h.batch_id = c.batch_id AND op <> 'delete'
