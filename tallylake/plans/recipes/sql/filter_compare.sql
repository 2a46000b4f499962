SELECT vendorid, tpep_pickup_datetime, trip_distance, fare_amount, tip_amount
FROM taxi_trips
WHERE fare_amount < 0 OR (fare_amount > 0 AND tip_amount > fare_amount)
