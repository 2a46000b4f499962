WITH delivered AS (
    SELECT dt, 'status' AS column_name, status AS value FROM payment_events
    UNION ALL SELECT dt, 'currency', currency FROM payment_events
    UNION ALL SELECT dt, 'payment_method', payment_method FROM payment_events
), days AS (SELECT DISTINCT dt FROM payment_events),
expected AS (
    SELECT dt, 'status' AS column_name, unnest(['INITIATED', 'COMPLETED', 'FAILED', 'REFUNDED', 'CHARGEBACK']) AS value
    FROM days
    UNION ALL SELECT dt, 'currency', 'NPR' FROM days
    UNION ALL SELECT dt, 'payment_method', unnest(['WALLET_BALANCE', 'CARD', 'BANK_TRANSFER']) FROM days
    UNION ALL SELECT dt, 'payment_method', 'BANK_TRANSFER_INSTANT' FROM days WHERE dt >= DATE '2026-01-21'
)
SELECT dt, column_name, value, 'unexpected' AS finding, count(*) AS row_count
FROM delivered ANTI JOIN expected USING (dt, column_name, value)
GROUP BY dt, column_name, value
UNION ALL
SELECT *, 'missing', 0 FROM expected ANTI JOIN delivered USING (dt, column_name, value)
