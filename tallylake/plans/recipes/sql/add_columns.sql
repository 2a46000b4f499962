SELECT payment_method, count(*) AS row_count,
       count(bank_reference_number) AS with_bank_reference_number, count(routing_details) AS with_routing_details
FROM (FROM event_log UNION ALL BY NAME FROM payment_events)
GROUP BY payment_method
