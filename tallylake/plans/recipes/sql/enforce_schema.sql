SELECT level, event_time, message, len(call_stack)::INTEGER AS stack_depth FROM ($valid_logs)
