WITH wanted AS (
    SELECT min(transaction_id) AS transaction_id FROM transaction_state WHERE status = 'COMPLETED'
    UNION
    SELECT min(transaction_id) FROM transaction_state
    WHERE status IN ('REFUNDED', 'CHARGEBACK') AND last_updated_at > TIMESTAMPTZ '2025-12-25 06:49:31+00'
)
FROM ($now_and_earlier)
