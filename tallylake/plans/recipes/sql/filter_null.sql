SELECT vendorid, tpep_pickup_datetime, trip_distance, fare_amount, tip_amount
FROM taxi_trips
WHERE fare_amount IS NULL OR trip_distance IS NULL OR trip_distance = 0
