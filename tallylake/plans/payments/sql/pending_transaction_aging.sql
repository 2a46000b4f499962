SELECT payment_method,
       CASE WHEN last_updated_at IS NULL THEN 'unknown'
            WHEN last_updated_at > TIMESTAMPTZ '2025-12-31 00:00:00+00' THEN 'under_a_day'
            WHEN last_updated_at > TIMESTAMPTZ '2025-12-25 00:00:00+00' THEN 'under_a_week'
            ELSE 'a_week_or_more' END AS age,
       count(*) AS transactions,
       sum($exact_amount)::DOUBLE AS pending_amount,
       min(last_updated_at) AS oldest_updated_at
FROM transaction_state
WHERE status = 'INITIATED'
GROUP BY ALL
