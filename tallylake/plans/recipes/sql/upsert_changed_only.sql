SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_state), 'updated', 'inserted') AS outcome
FROM (FROM ($state_from_log) EXCEPT FROM transaction_state)
