-- Every trip with its fare per mile as a 32-bit float.
SELECT *, (fare_amount / nullif(trip_distance, 0))::FLOAT AS ratio FROM taxi_trips
