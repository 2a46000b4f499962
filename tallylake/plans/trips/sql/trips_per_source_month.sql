-- What the compacted table holds, however it is divided into files.
SELECT source_month, count(*) AS row_count, count(DISTINCT t) AS distinct_rows, $total_sum
FROM taxi_trips AS t
GROUP BY source_month
