SELECT transaction_id, amount, (amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0) AS zscore
FROM transaction_state
WHERE isfinite(amount)
QUALIFY amount > 0 AND abs(zscore) < 3
