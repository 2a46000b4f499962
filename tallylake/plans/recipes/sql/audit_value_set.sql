WITH expected AS (SELECT unnest(['Manhattan', 'Queens', 'Brooklyn', 'Bronx', 'Staten Island']) AS wanted),
counts AS (SELECT borough, count(*) AS permits FROM film_permits GROUP BY borough)
SELECT coalesce(borough, wanted) AS value,
       CASE WHEN wanted IS NULL THEN 'unexpected' WHEN permits IS NULL THEN 'missing' ELSE 'ok' END AS finding,
       coalesce(permits, 0) AS row_count
FROM counts FULL JOIN expected ON borough = wanted
