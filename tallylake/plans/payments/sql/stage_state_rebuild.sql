WITH proposed AS (
    SELECT $event_as_state
    FROM (SELECT *, NULL::VARCHAR AS bank_reference_number, NULL::VARCHAR AS routing_details FROM event_log)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
), changes AS (
    SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_state), 'update', 'insert') AS op
    FROM (FROM proposed EXCEPT FROM transaction_state)
    UNION ALL BY NAME
    SELECT transaction_id, 'delete' AS op FROM transaction_state ANTI JOIN proposed USING (transaction_id)
)
SELECT 'rebuild' AS stage_id, *, (SELECT coalesce(max(batch_id), 0) FROM transaction_history) AS base_batch_id
FROM changes
