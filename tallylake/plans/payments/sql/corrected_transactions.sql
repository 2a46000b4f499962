SELECT transaction_id, merchant_id, amount, status, last_updated_at
FROM transaction_state
WHERE status IN ('REFUNDED', 'CHARGEBACK')
