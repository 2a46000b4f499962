SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount AS fare, trip_distance AS distance,
       ratio AS fare_per_distance_unit
FROM ($rated_trips)
WHERE ratio <= 4 AND trip_distance <= 2
