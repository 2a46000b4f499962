SELECT dt, CASE WHEN json_valid(line) THEN json_extract_string(line, 'event_timestamp') END AS written, event_timestamp
FROM ($screened_lines)
WHERE written IS NOT NULL
