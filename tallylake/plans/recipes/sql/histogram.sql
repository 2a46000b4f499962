WITH staged AS (SELECT 'amounts' AS stage, 20 AS bins, amount AS x FROM payment_events WHERE isfinite(amount))
SELECT bin, lower_edge, upper_edge, trips AS row_count FROM ($histogram_bins)
