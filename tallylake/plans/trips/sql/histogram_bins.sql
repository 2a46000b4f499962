-- The bins of each stage in a relation `staged(stage, bins, x)`.
WITH ranges AS (SELECT stage, bins, min(x) AS lo, max(x) AS hi FROM staged GROUP BY ALL),
placed AS (
    SELECT stage, if(lo = hi, 1, least(1 + floor(bins * (x - lo) / (hi - lo)), bins)) AS bin, count(*) AS trips
    FROM staged JOIN ranges USING (stage, bins)
    GROUP BY ALL
)
SELECT stage, bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / bins AS lower_edge,
       lo + bin * (hi - lo) / bins AS upper_edge, coalesce(trips, 0) AS trips
FROM (SELECT *, unnest(generate_series(1, if(lo = hi, 1, bins))) AS bin FROM ranges) LEFT JOIN placed USING (stage, bin)
