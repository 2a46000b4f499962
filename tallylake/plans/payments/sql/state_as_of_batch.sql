SELECT * EXCLUDE (op, loaded_at) FROM transaction_history
WHERE batch_id <= (SELECT max(batch_id) FROM table_commits WHERE summary['source.day'] = '2025-12-15')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
