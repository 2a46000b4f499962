SELECT vendorid, tpep_pickup_datetime, trip_distance, fare_amount,
       (fare_amount - avg(fare_amount) OVER ()) / nullif(stddev_pop(fare_amount) OVER (), 0) AS zscore
FROM taxi_trips
WHERE isfinite(fare_amount)
QUALIFY fare_amount > 0 AND abs(zscore) < 3
