SELECT * EXCLUDE (dt), true AS is_new FROM ($first_deliveries) WHERE event_id NOT IN (SELECT event_id FROM event_log)
UNION ALL BY NAME
SELECT *, false AS is_new FROM event_log
