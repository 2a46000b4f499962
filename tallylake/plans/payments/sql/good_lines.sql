-- The feed lines that load, as deliveries.
SELECT * EXCLUDE (line, reason, rejected) FROM ($screened_lines) WHERE NOT rejected
