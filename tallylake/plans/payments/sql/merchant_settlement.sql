SELECT *, row_number() OVER (ORDER BY net_payout DESC, merchant_id NULLS LAST) AS payout_rank
FROM (SELECT merchant_id, $settlement_amounts FROM transaction_state GROUP BY merchant_id)
