WITH final_log AS (
    SELECT transaction_id FROM event_log
    UNION ALL
    SELECT arg_min(transaction_id, dt) FROM payment_events
    WHERE transaction_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM event_log)
    GROUP BY event_id
)
SELECT transaction_id, merchant_id, status, amount, last_updated_at,
       (SELECT count(*) FROM final_log WHERE transaction_id = s.transaction_id) AS log_rows
FROM ($backfill_state) AS s
