SELECT payment_type, stddev_pop(tip_amount) FILTER (isfinite(tip_amount)) AS tip_stddev FROM taxi_trips GROUP BY 1
