SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS event_hour, count(*) AS row_count FROM app_logs GROUP BY 1
