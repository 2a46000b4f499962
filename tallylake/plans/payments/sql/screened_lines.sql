-- Every payment line that is not blank, screened.
WITH feed_lines AS (FROM payment_lines) FROM ($screened_feed)
