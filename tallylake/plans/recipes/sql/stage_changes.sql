SELECT 'manual_refunds' AS stage_id, *, 'update' AS op,
       (SELECT coalesce(max(batch_id), 0) FROM transaction_history) AS base_batch_id,
       TIMESTAMPTZ '2026-01-01 06:00:00+00' AS staged_at
FROM (FROM ($apply_manual_refunds) EXCEPT FROM transaction_state)
