SELECT level, event_time, message FROM app_logs WHERE level IN ('warning', 'error')
