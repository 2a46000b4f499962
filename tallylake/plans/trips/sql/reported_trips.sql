-- Every trip under the names that views and exports use.
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_date, tpep_dropoff_datetime AS dropoff_date,
       trip_distance AS distance, total_amount AS total
FROM taxi_trips
