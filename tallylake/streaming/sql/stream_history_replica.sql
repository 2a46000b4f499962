SELECT transaction_id, batch_id, op = 'delete' AS deleted, if(deleted, NULL, merchant_id) AS merchant_id,
       if(deleted, NULL, status) AS status, if(deleted, NULL, amount) AS amount,
       count(*) OVER (PARTITION BY transaction_id) AS changes_seen
FROM transaction_history
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY transaction_id)
