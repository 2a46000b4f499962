SELECT tpep_pickup_datetime, tip_amount
FROM taxi_trips
WHERE isfinite(tip_amount)
QUALIFY tip_amount > 0 AND tip_amount < 3 * stddev_pop(tip_amount) OVER ()
