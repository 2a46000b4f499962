WITH logged AS ($state_from_log)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_state), 'updated', 'inserted') AS outcome
FROM logged
UNION ALL
SELECT *, 'kept' FROM transaction_state ANTI JOIN logged USING (transaction_id)
