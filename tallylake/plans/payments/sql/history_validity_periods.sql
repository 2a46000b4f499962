WITH periods AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY transaction_id ORDER BY batch_id) AS valid_to FROM transaction_history
)
SELECT transaction_id, batch_id, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id) AS version_no,
       merchant_id, status, amount, loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE op <> 'delete'
