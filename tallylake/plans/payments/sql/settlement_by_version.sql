-- Rebuilds every version in full, which the job avoids.
WITH batches AS (SELECT DISTINCT batch_id FROM transaction_history),
states AS (
    SELECT b.batch_id, h.merchant_id, $payout AS payout
    FROM batches AS b JOIN transaction_history AS h ON h.batch_id <= b.batch_id
    QUALIFY row_number() OVER (PARTITION BY b.batch_id, transaction_id ORDER BY h.batch_id DESC) = 1 AND op <> 'delete'
), payouts AS (
    SELECT merchant_id, batch_id, sum(payout) AS net
    FROM (FROM states
          UNION ALL
          SELECT batch_id, merchant_id, 0 FROM batches, (SELECT DISTINCT merchant_id FROM transaction_history))
    GROUP BY ALL
)
SELECT merchant_id, batch_id,
       (net - lag(net, 1, 0) OVER (PARTITION BY merchant_id ORDER BY batch_id))::DOUBLE AS payout_change,
       net::DOUBLE AS net_payout
FROM payouts
QUALIFY payout_change <> 0
