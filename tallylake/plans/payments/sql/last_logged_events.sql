-- The event that should have decided each transaction: the newest of those ingested on its last day.
SELECT * FROM event_log
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY timezone('UTC', ingested_at)::DATE DESC NULLS LAST, event_timestamp DESC NULLS LAST, event_id DESC
) = 1
