-- Each stage's faults, whether it is sound or stale, and when it was first staged.
SELECT stage_id, count(*) AS staged_rows, count(*) - count(transaction_id) AS null_keys,
       count(DISTINCT transaction_id) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (
           op <> 'delete' AND (status IN ('INITIATED', 'COMPLETED', 'FAILED', 'REFUNDED', 'CHARGEBACK')) IS NOT TRUE
       ) AS bad_statuses,
       coalesce(min(base_batch_id) < (SELECT max(batch_id) FROM transaction_history), false) AS stale,
       null_keys + repeated_keys + bad_statuses = 0 AS sound, min(staged_at) AS first_staged
FROM (SELECT *, count(*) OVER (PARTITION BY stage_id, transaction_id) AS copies FROM staged_changes)
GROUP BY stage_id
