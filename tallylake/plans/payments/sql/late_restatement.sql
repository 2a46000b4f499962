WITH arrivals AS (
    SELECT timezone('UTC', event_timestamp)::DATE AS event_day, dt, count(*) AS event_count, sum($exact_amount) AS added
    FROM ($first_deliveries)
    WHERE status = 'COMPLETED' AND event_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT event_day, dt, event_count, added::DOUBLE AS added_amount,
       (SELECT sum(added) FROM arrivals WHERE event_day = a.event_day AND dt <= a.dt)::DOUBLE AS known_amount,
       (SELECT coalesce(sum(added), 0) FROM arrivals WHERE event_day = a.event_day AND dt > a.dt)::DOUBLE
           AS outstanding_amount
FROM arrivals AS a
