WITH variants AS (
    SELECT DISTINCT event_id, transaction_id, event_type, event_timestamp, merchant_id, customer_id, amount, currency,
           payment_method, status
    FROM (FROM payment_events UNION ALL BY NAME FROM event_log)
), events AS (
    SELECT event_id, count(*) AS deliveries, count(DISTINCT dt) AS delivery_days, min(dt) AS first_dt, max(dt) AS last_dt,
           event_id IN (SELECT event_id FROM event_log) AS already_logged,
           event_id IN (SELECT event_id FROM variants GROUP BY 1 HAVING count(*) > 1) AS conflicting
    FROM payment_events
    GROUP BY event_id
)
SELECT * FROM events WHERE deliveries > 1 OR already_logged
