SELECT level, event_time, message FROM app_logs WHERE event_time >= TIMESTAMPTZ '2026-01-29 09:30:00+00'
