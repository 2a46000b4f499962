SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS event_hour, level, count(*) AS records,
       count(*) FILTER (len(call_stack) > 0) AS records_with_stack,
       coalesce(sum(len(call_stack)), 0)::BIGINT AS stack_frames
FROM ($valid_logs)
GROUP BY 1, 2
