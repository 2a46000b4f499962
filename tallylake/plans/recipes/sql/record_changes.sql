SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_state), 'update', 'insert') AS op
FROM (SELECT * EXCLUDE (outcome) FROM ($backfill_state) EXCEPT FROM transaction_state)
