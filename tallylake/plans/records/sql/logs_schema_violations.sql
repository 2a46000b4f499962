WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(level) AS level_required,
           count(*) - count(event_time) AS event_time_required,
           count(*) - count(message) AS message_required,
           count(*) FILTER (len(call_stack) > list_count(call_stack)) AS frames_required,
           count(*) - (SELECT count(*) FROM ($valid_logs)) AS "any"
    FROM app_logs
)
SELECT rule, violations, checked_rows, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR rule IN (level_required, event_time_required, message_required, frames_required, "any"))
