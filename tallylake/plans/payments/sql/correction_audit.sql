WITH ends AS (
    SELECT transaction_id, max(batch_id) AS last_batch,
           max(batch_id) FILTER (op = 'delete' OR (status IN ('REFUNDED', 'CHARGEBACK')) IS NOT TRUE) AS last_other
    FROM transaction_history
    GROUP BY transaction_id
), runs AS (
    SELECT transaction_id, last_batch, last_other,
           min(batch_id) AS corrected_batch_id, arg_min(loaded_at, batch_id) AS corrected_at
    FROM ends JOIN transaction_history USING (transaction_id)
    WHERE last_other IS NULL OR batch_id > last_other
    GROUP BY ALL
)
SELECT r.transaction_id, n.merchant_id, n.status, n.amount, n.last_updated_at, corrected_batch_id, corrected_at,
       b.merchant_id AS before_merchant_id, b.status AS before_status, b.amount AS before_amount,
       b.last_updated_at AS before_updated_at
FROM runs AS r
JOIN transaction_history AS n ON n.transaction_id = r.transaction_id AND n.batch_id = last_batch
LEFT JOIN transaction_history AS b ON b.transaction_id = r.transaction_id AND b.batch_id = last_other AND b.op <> 'delete'
