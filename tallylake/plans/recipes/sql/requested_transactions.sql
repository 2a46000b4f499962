SELECT transaction_id, status, amount, last_updated_at
FROM transaction_state
WHERE transaction_id IN (SELECT transaction_id FROM correction_requests)
