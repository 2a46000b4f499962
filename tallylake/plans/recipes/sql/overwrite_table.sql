SELECT DISTINCT * FROM film_permits
