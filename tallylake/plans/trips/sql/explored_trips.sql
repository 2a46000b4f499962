-- The trips with a finite fare from May 2021 on, and whether that fare is positive and within three deviations.
SELECT *, fare_amount > 0 AND abs(fare_amount - avg(fare_amount) OVER ()) < 3 * stddev_pop(fare_amount) OVER () AS ordinary
FROM taxi_trips
WHERE isfinite(fare_amount) AND tpep_pickup_datetime >= TIMESTAMPTZ '2021-05-01 00:00:00+00'
