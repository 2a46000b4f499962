-- The state at the history's last batch.
SELECT * FROM transaction_history
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
