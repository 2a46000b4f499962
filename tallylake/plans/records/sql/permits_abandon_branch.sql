SELECT borough, count(*) FILTER (borough IS NULL) AS branch_permits, count(*) AS main_permits
FROM film_permits
GROUP BY borough
