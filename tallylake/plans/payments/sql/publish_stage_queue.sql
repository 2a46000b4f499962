WITH RECURSIVE rivals AS (
    SELECT a.stage_id, list(DISTINCT b.stage_id) AS rivals
    FROM staged_changes AS a JOIN staged_changes AS b USING (transaction_id)
    GROUP BY 1
), waiting AS (
    SELECT stage_id, sound, rivals, row_number() OVER (ORDER BY first_staged, stage_id) AS queue_no,
           stage_id IN (
               SELECT stage_id FROM staged_changes JOIN transaction_history USING (transaction_id)
               WHERE batch_id > base_batch_id
           ) AS overtaken,
           (SELECT count(*) FROM staged_changes WHERE stage_id = a.stage_id AND op <> 'delete')
           - (SELECT count(*) FROM staged_changes JOIN transaction_state USING (transaction_id) WHERE stage_id = a.stage_id)
               AS growth
    FROM ($stage_audits) AS a LEFT JOIN rivals USING (stage_id)
), turns(stage_id, queue_no, outcome, state_rows, published) AS (
    SELECT NULL::VARCHAR, 0::BIGINT, NULL::VARCHAR, count(*), []::VARCHAR[] FROM transaction_state
    UNION ALL
    SELECT w.stage_id, w.queue_no,
           CASE WHEN NOT sound THEN 'failed_audit'
                WHEN overtaken OR list_has_any(rivals, published) THEN 'conflict' ELSE 'published' END AS verdict,
           state_rows + if(verdict = 'published', growth, 0),
           if(verdict = 'published', list_append(published, w.stage_id), published)
    FROM turns AS t JOIN waiting AS w ON w.queue_no = t.queue_no + 1
)
SELECT stage_id, queue_no, outcome, state_rows FROM turns WHERE queue_no > 0
