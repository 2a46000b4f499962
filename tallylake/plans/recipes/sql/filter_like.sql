SELECT permit_id, borough, streets FROM film_permits WHERE contains(streets, ' AVENUE FROM ')
