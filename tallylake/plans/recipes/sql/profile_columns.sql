WITH described AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
           CASE WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(split_part(column_type, ' ', 1)) END AS data_type
    FROM (DESCRIBE payment_events)
), filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM payment_events) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
), spreads AS (
    SELECT 'amount' AS column_name, min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value,
           stddev_pop(amount) AS stddev_value
    FROM payment_events
    WHERE isfinite(amount)
)
SELECT column_name, column_no, data_type, (SELECT count(*) FROM payment_events) AS row_count, non_null,
       min_value, max_value, mean_value, stddev_value
FROM described JOIN filled USING (column_name) LEFT JOIN spreads USING (column_name)
