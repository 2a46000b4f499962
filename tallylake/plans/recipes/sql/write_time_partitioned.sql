SELECT timezone('UTC', ingested_at)::DATE AS ingested_at_day, count(*) AS row_count FROM event_log GROUP BY 1
