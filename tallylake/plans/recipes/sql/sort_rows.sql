SELECT transaction_id, status, amount, last_updated_at,
       row_number() OVER (ORDER BY last_updated_at DESC NULLS LAST, transaction_id) AS row_no
FROM transaction_state
