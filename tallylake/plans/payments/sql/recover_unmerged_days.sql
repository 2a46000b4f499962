WITH missed AS (
    FROM (SELECT *, ingested_at::DATE AS missed_day FROM event_log)
    WHERE transaction_id IS NOT NULL AND missed_day IS NOT NULL
      AND NOT EXISTS (FROM table_commits WHERE summary['source.day'] = missed_day::VARCHAR)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY missed_day DESC, event_timestamp DESC NULLS LAST, event_id DESC) = 1
), judged AS (
    SELECT *, EXISTS (FROM transaction_history h
                      WHERE h.transaction_id = missed.transaction_id AND h.loaded_at::DATE > missed_day) AS superseded
    FROM missed
)
SELECT e.transaction_id, missed_day, event_id,
       CASE WHEN superseded THEN 'superseded' WHEN s.transaction_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       if(superseded, s.merchant_id, e.merchant_id) AS merchant_id, if(superseded, s.status, e.status) AS status,
       if(superseded, s.amount, e.amount) AS amount, if(superseded, s.last_updated_at, event_timestamp) AS last_updated_at
FROM judged e LEFT JOIN transaction_state s ON s.transaction_id = e.transaction_id
