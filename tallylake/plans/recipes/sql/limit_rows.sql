SELECT transaction_id, status, amount, last_updated_at
FROM transaction_state
WHERE status IN ('REFUNDED', 'CHARGEBACK')
ORDER BY last_updated_at DESC NULLS LAST, transaction_id
LIMIT 100
