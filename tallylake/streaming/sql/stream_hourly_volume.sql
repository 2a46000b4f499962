SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS event_hour, payment_method, count(*) AS deliveries,
       count(*) FILTER (dt > timezone('UTC', event_timestamp)::DATE) AS late_deliveries,
       sum($exact_amount)::DOUBLE AS amount_sum
FROM ($good_lines)
GROUP BY 1, 2
