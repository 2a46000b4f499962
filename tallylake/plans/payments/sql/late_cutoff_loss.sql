WITH sales AS (
    SELECT payment_method, greatest(dt - event_timestamp::DATE, 0)::INTEGER AS days_late, $exact_amount AS amount
    FROM ($first_deliveries)
    WHERE status = 'COMPLETED' AND event_timestamp IS NOT NULL
)
SELECT c.payment_method, c.days_late AS wait_days,
       count(*) FILTER (s.days_late = c.days_late) AS arrived_sales,
       count(*) FILTER (s.days_late > c.days_late) AS missed_sales,
       sum(if(s.days_late > c.days_late, s.amount, 0))::DOUBLE AS missed_amount,
       missed_sales / count(*) AS missed_share
FROM (SELECT DISTINCT payment_method, days_late FROM sales) AS c
JOIN sales AS s ON s.payment_method IS NOT DISTINCT FROM c.payment_method
GROUP BY 1, 2
