-- Builds each stage's whole preview, which the job avoids.
WITH published AS (
    SELECT * FROM (SELECT DISTINCT stage_id FROM staged_changes), transaction_state
), preview AS (
    SELECT * FROM published ANTI JOIN staged_changes USING (stage_id, transaction_id)
    UNION ALL BY NAME
    SELECT * FROM staged_changes WHERE op <> 'delete'
)
SELECT stage_id, merchant_id, sum(payout)::DOUBLE AS payout_change
FROM (SELECT stage_id, merchant_id, $payout AS payout FROM preview
      UNION ALL
      SELECT stage_id, merchant_id, -($payout) FROM published)
GROUP BY ALL
HAVING sum(payout) <> 0
