WITH wanted AS (
    SELECT transaction_id FROM correction_requests WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id ORDER BY count(*) DESC, transaction_id LIMIT 1
)
FROM ($now_and_earlier)
