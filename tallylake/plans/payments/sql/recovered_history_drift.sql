WITH earlier AS (FROM transaction_state), later AS (
    FROM recovered_history
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1 AND op <> 'delete'
)
FROM ($state_differences)
