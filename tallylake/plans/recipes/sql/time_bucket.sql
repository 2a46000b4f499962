SELECT timezone('UTC', event_timestamp)::DATE AS event_day,
       to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS event_hour, count(*) AS deliveries
FROM payment_events
GROUP BY 1, 2
