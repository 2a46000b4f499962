WITH disputed AS (
    SELECT transaction_id, count(*) AS requests FROM correction_requests WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT d.transaction_id,
       if(event_id IS NULL, 0,
          row_number() OVER (PARTITION BY d.transaction_id ORDER BY event_timestamp NULLS FIRST, event_id)) AS event_no,
       requests, s.status AS current_status, event_id, e.status AS event_status, e.amount, event_timestamp
FROM disputed AS d
LEFT JOIN transaction_state AS s ON s.transaction_id = d.transaction_id
LEFT JOIN (SELECT DISTINCT * FROM event_log) AS e ON e.transaction_id = d.transaction_id
