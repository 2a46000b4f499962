SELECT vendorid, tpep_pickup_datetime, pulocationid, trip_distance, tip_amount,
       tip_amount / nullif(trip_distance, 0) AS tip_per_mile
FROM taxi_trips
