SELECT borough, category, count(*) AS permit_cnt FROM film_permits GROUP BY borough, category
