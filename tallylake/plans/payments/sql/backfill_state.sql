WITH delivered AS (SELECT $event_as_state FROM ($applied_deliveries))
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_state), 'updated', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM transaction_state ANTI JOIN delivered USING (transaction_id)
