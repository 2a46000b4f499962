SELECT borough, count(*) AS permit_cnt, count(DISTINCT permit_id) AS distinct_permits,
       coalesce(sum(length(streets)), 0)::BIGINT AS street_chars
FROM film_permits
GROUP BY borough
