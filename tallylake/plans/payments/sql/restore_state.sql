WITH wanted AS (SELECT transaction_id, $state_fields FROM ($pinned_state)),
present AS (SELECT transaction_id, $state_fields FROM ($newest_state)),
changes AS (
    SELECT *, if(transaction_id IN (SELECT transaction_id FROM present), 'update', 'insert') AS op
    FROM (FROM wanted EXCEPT FROM present)
    UNION ALL BY NAME
    SELECT transaction_id, 'delete' AS op FROM present ANTI JOIN wanted USING (transaction_id)
)
SELECT *,
       1 + greatest((SELECT max(batch_id) FROM table_commits), (SELECT max(batch_id) FROM transaction_history)) AS batch_id
FROM changes
WHERE EXISTS ($pinned_batches)
