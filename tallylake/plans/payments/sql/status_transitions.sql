WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id) AS n FROM transaction_history
)
SELECT a.status AS from_status, b.status AS to_status,
       count(*) AS transitions, count(DISTINCT a.transaction_id) AS transactions,
       count(*) FILTER (a.merchant_id IS DISTINCT FROM b.merchant_id) AS merchant_changes,
       count(*) FILTER (b.last_updated_at < a.last_updated_at) AS backdated
FROM numbered AS a JOIN numbered AS b ON a.transaction_id = b.transaction_id AND b.n = a.n + 1
WHERE a.op <> 'delete' AND b.op <> 'delete'
GROUP BY 1, 2
