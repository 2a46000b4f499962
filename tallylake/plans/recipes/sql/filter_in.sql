SELECT transaction_id, status, amount, last_updated_at FROM transaction_state WHERE status IN ('INITIATED', 'FAILED')
