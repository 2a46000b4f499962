SELECT transaction_id, status,
       (row_number() OVER (PARTITION BY status ORDER BY amount DESC NULLS LAST, transaction_id))::INTEGER AS amount_rank,
       merchant_id, amount
FROM transaction_state
QUALIFY amount_rank <= 10
