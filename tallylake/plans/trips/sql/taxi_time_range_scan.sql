SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, tip_amount, total_amount
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2021-05-01 00:00:00+00'
  AND tpep_pickup_datetime < TIMESTAMPTZ '2021-05-08 12:00:00+00'
