-- Builds every preview in full, which the job avoids.
WITH published AS (SELECT * FROM (SELECT DISTINCT stage_id FROM staged_changes), transaction_state),
sides AS (
    SELECT stage_id, status, amount, false AS previewed FROM published
    UNION ALL SELECT stage_id, status, amount, true FROM published ANTI JOIN staged_changes USING (stage_id, transaction_id)
    UNION ALL SELECT stage_id, status, amount, true FROM staged_changes WHERE op <> 'delete'
)
SELECT stage_id, status, count(*) FILTER (NOT previewed) AS published_rows, count(*) FILTER (previewed) AS preview_rows,
       sum(if(previewed, 0, $exact_amount))::DOUBLE AS published_amount,
       sum(if(previewed, $exact_amount, 0))::DOUBLE AS preview_amount
FROM sides
GROUP BY stage_id, status
