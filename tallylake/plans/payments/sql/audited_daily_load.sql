WITH days AS (
    SELECT dt, count(*) AS deliveries,
           count(*) FILTER (
               transaction_id IS NULL
               OR (status IN ('INITIATED', 'COMPLETED', 'FAILED', 'REFUNDED', 'CHARGEBACK')) IS NOT TRUE
           ) AS bad_deliveries,
           20 * bad_deliveries <= deliveries AS published
    FROM payment_events
    GROUP BY dt
), versions AS (
    SELECT transaction_id, status, DATE '-infinity' AS since FROM transaction_state
    UNION ALL
    SELECT transaction_id, status, dt FROM ($latest_event_per_day) WHERE dt IN (SELECT dt FROM days WHERE published)
), states AS (
    SELECT dt, transaction_id, status FROM days JOIN versions ON since <= dt
    QUALIFY row_number() OVER (PARTITION BY dt, transaction_id ORDER BY since DESC) = 1
)
SELECT days.*, count(transaction_id) AS state_rows, count(*) FILTER (status = 'COMPLETED') AS completed_rows
FROM days LEFT JOIN states USING (dt)
GROUP BY ALL
