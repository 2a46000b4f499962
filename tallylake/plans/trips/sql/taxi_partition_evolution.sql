SELECT vendorid, count(*) FILTER (is_first) AS old_layout_rows, count(*) FILTER (NOT is_first) AS new_layout_rows, $total_sum
FROM (SELECT *, source_month = min(source_month) OVER () AS is_first FROM taxi_trips)
GROUP BY vendorid
