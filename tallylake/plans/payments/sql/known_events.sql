-- Each event as logged, or else as it first arrived.
SELECT DISTINCT * FROM event_log
UNION ALL BY NAME
SELECT * FROM ($first_deliveries) WHERE event_id NOT IN (SELECT event_id FROM event_log)
