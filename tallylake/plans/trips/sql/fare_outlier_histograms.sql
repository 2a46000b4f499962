WITH explored AS ($explored_trips),
staged AS (
    SELECT 'raw' AS stage, 10 AS bins, fare_amount AS x FROM explored
    UNION ALL
    SELECT 'clean', 10, fare_amount FROM explored WHERE ordinary
)
SELECT * FROM ($histogram_bins)
