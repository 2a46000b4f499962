WITH oldest AS (
    SELECT coalesce(min(batch_id) FILTER (loaded_at >= TIMESTAMPTZ '2025-12-20 00:00:00+00'), max(batch_id)) AS kept
    FROM transaction_history
)
SELECT * FROM transaction_history WHERE batch_id > (FROM oldest)
UNION ALL
SELECT transaction_id, $state_fields, 'insert', (FROM oldest),
       (SELECT max(loaded_at) FROM transaction_history WHERE batch_id = (FROM oldest))
FROM transaction_history
WHERE batch_id <= (FROM oldest)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
