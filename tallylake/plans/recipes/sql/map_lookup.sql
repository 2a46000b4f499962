SELECT batch_id, count(*) AS changes, summary['app.id'] AS app_id, summary['source.day'] AS source_day
FROM transaction_history LEFT JOIN table_commits USING (batch_id)
GROUP BY ALL
