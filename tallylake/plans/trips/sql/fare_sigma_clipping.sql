WITH RECURSIVE passes(round_no, fare, removed) AS (
    SELECT 0, fare_amount, false FROM taxi_trips WHERE isfinite(fare_amount)
    UNION ALL
    SELECT round_no + 1, fare,
           min(fare) OVER () < max(fare) OVER () AND abs(fare - avg(fare) OVER ()) >= 3 * stddev_pop(fare) OVER ()
    FROM (FROM passes QUALIFY round_no = 0 OR bool_or(removed) OVER ())
    WHERE NOT removed
)
SELECT round_no, count(*) AS rows_in, avg(fare) AS mean_fare, stddev_pop(fare) AS stddev_fare,
       count(*) FILTER (removed) AS rows_removed
FROM passes
WHERE round_no > 0
GROUP BY round_no
