WITH feed_lines AS (FROM followup_lines), loaded AS (
    SELECT $event_as_state
    FROM ($screened_feed)
    WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, event_timestamp DESC NULLS LAST, event_id DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM transaction_state ANTI JOIN loaded USING (transaction_id)
