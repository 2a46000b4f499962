WITH candidates AS (SELECT $event_as_state FROM ($newest_deliveries)),
outcomes AS (
    SELECT coalesce(s.transaction_id, c.transaction_id) AS transaction_id,
           CASE WHEN s.transaction_id IS NULL THEN 'inserted'
                WHEN c.transaction_id IS NULL THEN 'kept'
                WHEN c.last_updated_at > coalesce(s.last_updated_at, '-infinity') THEN 'updated'
                ELSE 'stale' END AS outcome
    FROM transaction_state AS s FULL JOIN candidates AS c ON s.transaction_id = c.transaction_id
)
SELECT * FROM candidates JOIN outcomes USING (transaction_id) WHERE outcome IN ('inserted', 'updated')
UNION ALL
SELECT * FROM transaction_state JOIN outcomes USING (transaction_id) WHERE outcome IN ('kept', 'stale')
