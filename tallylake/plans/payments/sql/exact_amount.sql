-- A row's amount rounded to cents, or 0 if it is null or not finite.
coalesce(try_cast(amount::VARCHAR AS DECIMAL(38, 2)), 0)
