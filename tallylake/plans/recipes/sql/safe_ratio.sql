SELECT tpep_pickup_datetime, trip_distance,
       fare_amount / nullif(trip_distance, 0) AS fare_per_mile, tip_amount / nullif(trip_distance, 0) AS tip_per_mile
FROM taxi_trips
