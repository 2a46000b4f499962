WITH punctual AS (
    WITH feed_lines AS (FROM followup_lines WHERE arrived_on <= dt) FROM ($screened_feed)
), late AS (
    WITH feed_lines AS (FROM followup_lines WHERE arrived_on > dt) FROM ($screened_feed)
), good AS (
    FROM (SELECT *, false AS is_late FROM punctual UNION ALL SELECT *, true FROM late) WHERE NOT rejected
), logged AS (
    SELECT transaction_id, count(*) FILTER (NOT is_late) AS first_run, count(*) FILTER (is_late) AS rerun
    FROM (FROM good QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY is_late, dt) = 1)
    GROUP BY transaction_id
)
SELECT transaction_id, merchant_id, status, amount, event_timestamp AS last_updated_at,
       coalesce(first_run, 0) AS first_run_events, coalesce(rerun, 0) AS rerun_events
FROM good LEFT JOIN logged USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, event_timestamp DESC NULLS LAST, event_id DESC) = 1
