WITH changes AS (SELECT *, struct_pack($state_fields) AS fields FROM transaction_history)
SELECT c.batch_id,
       count(*) AS changes,
       count(*) FILTER (c.op = 'insert' AND p.op <> 'delete') AS inserts_of_present_keys,
       count(*) FILTER (c.op <> 'insert' AND coalesce(p.op, 'delete') = 'delete') AS changes_to_absent_keys,
       count(*) FILTER (c.op = 'update' AND p.op <> 'delete' AND c.fields IS NOT DISTINCT FROM p.fields) AS empty_updates,
       count(*) FILTER (c.loaded_at < p.loaded_at) AS loaded_out_of_order,
       inserts_of_present_keys + changes_to_absent_keys + empty_updates + loaded_out_of_order = 0 AS passed
FROM changes AS c ASOF LEFT JOIN changes AS p ON c.transaction_id = p.transaction_id AND c.batch_id > p.batch_id
GROUP BY c.batch_id
