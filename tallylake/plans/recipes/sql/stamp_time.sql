SELECT request_id, requested_at, TIMESTAMPTZ '2026-01-01 06:00:00+00' AS handled_at,
       floor((epoch_us(handled_at) - epoch_us(requested_at)) / 1e6)::BIGINT AS waited_seconds
FROM correction_requests
