WITH earlier AS (
    SELECT * FROM transaction_history
    WHERE batch_id <= (SELECT min(batch_id) FROM ($pinned_batches))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
), later AS ($pinned_state)
FROM ($state_differences)
