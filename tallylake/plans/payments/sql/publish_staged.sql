WITH chosen AS (
    SELECT * FROM staged_changes
    WHERE stage_id = (SELECT stage_id FROM ($stage_audits) WHERE sound AND NOT stale ORDER BY first_staged, stage_id LIMIT 1)
)
SELECT transaction_id, $state_fields, stage_id FROM chosen WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM transaction_state ANTI JOIN chosen USING (transaction_id)
