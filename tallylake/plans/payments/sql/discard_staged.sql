SELECT stage_id,
       CASE WHEN stage_id = 'job_03' THEN 'dropped'
            WHEN max(staged_at) < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'expired' ELSE 'kept' END AS outcome,
       if(outcome = 'kept', 0, count(*)) AS rows_removed, if(outcome = 'kept', count(*), 0) AS rows_left
FROM staged_changes
GROUP BY stage_id
