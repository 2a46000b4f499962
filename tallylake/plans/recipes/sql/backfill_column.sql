SELECT vendorid, tpep_pickup_datetime, fare_amount, trip_distance, ratio AS fare_per_distance_unit FROM ($rated_trips)
