-- What the day-partitioned table holds, however it is divided into files.
SELECT timezone('UTC', tpep_pickup_datetime)::DATE AS pickup_day, count(*) AS row_count,
       count(DISTINCT source_month) AS source_months,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips
GROUP BY 1
