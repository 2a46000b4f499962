WITH versions AS (
    SELECT *, DATE '-infinity' AS dt FROM transaction_state
    UNION ALL BY NAME
    SELECT * EXCLUDE (superseded_events) FROM ($latest_event_per_day)
), compared AS (
    SELECT *, struct_pack($state_fields) AS fields, lag(struct_pack($state_fields)) OVER days AS previous
    FROM versions
    WINDOW days AS (PARTITION BY transaction_id ORDER BY dt)
)
SELECT transaction_id, $state_fields, if(previous IS NULL, 'insert', 'update') AS op, dt
FROM compared
WHERE isfinite(dt) AND fields IS DISTINCT FROM previous
