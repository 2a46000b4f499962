SELECT event_time, message, len(call_stack)::INTEGER AS stack_depth, call_stack[1] AS top_frame
FROM app_logs
WHERE level = 'error'
