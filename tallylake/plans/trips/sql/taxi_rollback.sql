WITH versions(version, operation) AS (VALUES (1, 'load'), (2, 'update'), (3, 'delete'), (4, 'delete'), (5, 'rollback')),
rated AS ($rated_trips),
contents AS (
    SELECT 2 AS version, fare_amount, ratio FROM rated
    UNION ALL SELECT 3, fare_amount, ratio FROM rated WHERE (ratio > 4 OR trip_distance > 2) IS NOT TRUE
    UNION ALL SELECT 4, fare_amount, ratio FROM rated WHERE ratio <= 4 AND trip_distance <= 2
    UNION ALL SELECT unnest([1, 5]), fare_amount, NULL FROM rated
)
SELECT v.version, operation, count(c.version) AS row_count, count(ratio) AS rows_with_ratio,
       coalesce(sum(try_cast(fare_amount::VARCHAR AS DECIMAL(38, 2))), 0)::DOUBLE AS fare_sum
FROM versions AS v LEFT JOIN contents AS c ON c.version = v.version
GROUP BY 1, 2
