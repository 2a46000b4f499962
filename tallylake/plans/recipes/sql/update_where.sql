WITH checked AS (
    SELECT *, upper(trim(status, ' ')) AS respelled,
           respelled <> status AND respelled IN ('INITIATED', 'COMPLETED', 'FAILED', 'REFUNDED', 'CHARGEBACK') AS wrong
    FROM transaction_state
)
SELECT * EXCLUDE (respelled, wrong) REPLACE (
    if(wrong, respelled, status) AS status,
    if(wrong, TIMESTAMPTZ '2026-01-01 06:00:00+00', last_updated_at) AS last_updated_at
)
FROM checked
