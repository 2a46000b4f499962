-- What the hour-partitioned table holds, however it is divided into files.
SELECT to_timestamp(floor(epoch(tpep_pickup_datetime) / 3600) * 3600) AS pickup_hour, count(*) AS row_count, $total_sum
FROM taxi_trips
GROUP BY 1
