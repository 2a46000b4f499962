WITH tips AS (SELECT tip_amount AS x FROM ($explored_trips) WHERE ordinary AND isfinite(tip_amount)),
staged AS (
    SELECT 'all' AS stage, 22 AS bins, x FROM tips
    UNION ALL
    SELECT 'cut', 50, x FROM tips WHERE x > 0 AND x < 3 * (SELECT stddev_pop(x) FROM tips)
)
SELECT * EXCLUDE (upper_edge) FROM ($histogram_bins)
