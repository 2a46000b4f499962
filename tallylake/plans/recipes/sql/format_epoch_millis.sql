SELECT batch_id, epoch_us(max(loaded_at)) // 1000 AS loaded_ms,
       strftime(timezone('UTC', max(loaded_at)), '%Y-%m-%d %H:%M:%S UTC') AS loaded_utc
FROM transaction_history
GROUP BY batch_id
