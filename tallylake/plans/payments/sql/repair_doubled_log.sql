SELECT ingested_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_events, max(copies) > 1 AS rewritten
FROM (SELECT ingested_at::DATE AS ingested_day, event_id, count(*) AS copies FROM event_log GROUP BY ALL)
GROUP BY ingested_day
