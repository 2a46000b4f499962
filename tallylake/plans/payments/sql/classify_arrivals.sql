WITH events AS (SELECT *, (dt - timezone('UTC', event_timestamp)::DATE)::INTEGER AS lag FROM ($first_deliveries)),
classed AS (
    SELECT dt, lag,
           CASE WHEN status IN ('REFUNDED', 'CHARGEBACK', 'FAILED') AND EXISTS (
                    FROM events WHERE transaction_id = e.transaction_id AND status = 'COMPLETED' AND dt < e.dt
                ) THEN 'correction'
                WHEN lag > 0 THEN 'lagged' WHEN lag = 0 THEN 'same_day' ELSE 'other' END AS arrival_class
    FROM events AS e
)
SELECT dt, arrival_class, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share,
       max(lag) AS max_lag_days
FROM classed
GROUP BY dt, arrival_class
