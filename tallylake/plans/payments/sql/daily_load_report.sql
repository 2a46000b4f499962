WITH calendar AS (
    SELECT DATE '2026-01-01' + n::INTEGER AS dt FROM range(30) AS days(n)
    UNION
    SELECT dt FROM payment_lines
), lines AS ($screened_lines),
good AS (
    SELECT dt, event_id, transaction_id,
           dt = min(dt) OVER (PARTITION BY event_id) AS new_event,
           dt = min(dt) OVER (PARTITION BY transaction_id) AS new_transaction
    FROM lines WHERE NOT rejected
)
SELECT dt,
       if(dt IN (SELECT dt FROM payment_lines), 'loaded', 'missing') AS outcome,
       (SELECT count(*) FROM lines WHERE dt = c.dt) AS lines_read,
       (SELECT count(*) FROM lines WHERE dt = c.dt AND rejected) AS lines_rejected,
       (SELECT count(DISTINCT event_id) FROM good WHERE dt = c.dt AND new_event) AS events_logged,
       (SELECT count(DISTINCT transaction_id) FROM good WHERE dt = c.dt AND new_transaction) AS transactions_inserted,
       (SELECT count(DISTINCT transaction_id) FROM good WHERE dt = c.dt AND NOT new_transaction) AS transactions_updated
FROM calendar AS c
