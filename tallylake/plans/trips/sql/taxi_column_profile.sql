WITH described AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
           CASE WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(split_part(column_type, ' ', 1)) END AS data_type
    FROM (DESCRIBE taxi_trips)
), filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM taxi_trips) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
), spreads AS (
    SELECT column_name, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
    FROM ($double_values)
    WHERE isfinite(x)
    GROUP BY column_name
)
SELECT column_name, column_no, data_type, (SELECT count(*) FROM taxi_trips) AS row_count, non_null,
       min_value, max_value, mean_value, stddev_value
FROM described JOIN filled USING (column_name) LEFT JOIN spreads USING (column_name)
