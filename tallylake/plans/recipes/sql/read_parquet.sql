SELECT source_month, count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips
GROUP BY source_month
