-- Each transaction of `wanted` as it stands and as it stood at the disputed time.
WITH shown AS (
    SELECT transaction_id, 'now' AS as_of, merchant_id, status, amount, last_updated_at FROM transaction_state
    UNION ALL
    SELECT transaction_id, 'earlier', merchant_id, status, amount, last_updated_at FROM ($state_as_of_time)
)
SELECT asked.*, shown.as_of IS NOT NULL AS found, merchant_id, status, amount, last_updated_at
FROM (SELECT transaction_id, unnest(['now', 'earlier']) AS as_of FROM wanted WHERE transaction_id IS NOT NULL) AS asked
LEFT JOIN shown ON shown.transaction_id = asked.transaction_id AND shown.as_of = asked.as_of
