-- The log records that have all required fields and no null stack frame.
SELECT * FROM app_logs
WHERE level IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
  AND (len(call_stack) > list_count(call_stack)) IS NOT TRUE
