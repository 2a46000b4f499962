WITH counts AS (
    SELECT borough, count(*) AS permits, count(*) FILTER (borough IS DISTINCT FROM 'Manhattan') AS staged
    FROM film_permits
    GROUP BY borough
), audit AS (
    SELECT count(*) = 4 AND count(*) FILTER (borough IN ('Queens', 'Brooklyn', 'Bronx', 'Staten Island')) = 4 AS passed
    FROM counts
    WHERE staged > 0
)
SELECT borough, permits AS permits_while_staged, staged AS staged_permits,
       if((FROM audit), staged, permits) AS published_permits, (FROM audit) AS audit_passed
FROM counts
