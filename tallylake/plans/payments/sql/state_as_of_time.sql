SELECT * EXCLUDE (op, loaded_at) FROM transaction_history
WHERE loaded_at <= TIMESTAMPTZ '2025-12-25 06:49:31+00'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
