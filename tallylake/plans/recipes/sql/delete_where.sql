SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount
FROM taxi_trips
WHERE (total_amount < 0 OR tpep_dropoff_datetime < tpep_pickup_datetime) IS NOT TRUE
