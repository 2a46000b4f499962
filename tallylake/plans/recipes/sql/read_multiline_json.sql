SELECT * FROM film_permits
