-- The exact sum of the trips' totals.
coalesce(sum(try_cast(total_amount::VARCHAR AS DECIMAL(38, 2))), 0)::DOUBLE AS total_sum
