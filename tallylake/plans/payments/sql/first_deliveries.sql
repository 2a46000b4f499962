-- Each delivered event as it first arrived.
SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt) = 1
