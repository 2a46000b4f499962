SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS commit_no, parent_batch_id,
       strftime(epoch_ms(committed_ms), '%Y-%m-%d %H:%M:%S UTC') AS committed_utc,
       operation, summary['wap.id'] AS stage_id,
       (SELECT count(*) FROM transaction_history WHERE batch_id = c.batch_id AND op = 'insert') AS inserted_rows,
       (SELECT count(*) FROM transaction_history WHERE batch_id = c.batch_id AND op = 'update') AS updated_rows,
       (SELECT count(*) FROM transaction_history WHERE batch_id = c.batch_id AND op = 'delete') AS deleted_rows
FROM table_commits AS c
