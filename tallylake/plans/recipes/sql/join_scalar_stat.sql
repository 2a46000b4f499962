SELECT tpep_pickup_datetime, tip_amount,
       (SELECT avg(tip_amount) FROM taxi_trips WHERE isfinite(tip_amount)) AS tip_mean,
       (SELECT stddev_pop(tip_amount) FROM taxi_trips WHERE isfinite(tip_amount)) AS tip_stddev
FROM taxi_trips
