SELECT ingested_day, payment_method, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY ingested_day) AS share,
       count(*) FILTER (bank_reference_number IS NOT NULL AND routing_details IS NOT NULL) AS with_bank_fields
FROM (SELECT *, timezone('UTC', ingested_at)::DATE AS ingested_day FROM ($known_events))
GROUP BY ingested_day, payment_method
