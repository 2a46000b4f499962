WITH events AS (
    SELECT merchant_id, timezone('UTC', event_timestamp)::DATE AS event_day, status = 'COMPLETED' AS is_sale
    FROM ($first_deliveries)
    WHERE status IN ('COMPLETED', 'REFUNDED', 'CHARGEBACK') AND event_timestamp IS NOT NULL
)
SELECT d.merchant_id, d.event_day, count(*) FILTER (is_sale) AS sales_7d, count(*) FILTER (NOT is_sale) AS corrections_7d,
       corrections_7d / nullif(sales_7d, 0) AS correction_rate
FROM (SELECT DISTINCT merchant_id, event_day FROM events) AS d
JOIN events AS e ON e.merchant_id IS NOT DISTINCT FROM d.merchant_id AND e.event_day BETWEEN d.event_day - 6 AND d.event_day
GROUP BY 1, 2
