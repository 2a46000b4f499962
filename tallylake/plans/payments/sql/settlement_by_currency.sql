SELECT currency, merchant_id, grouping(merchant_id) = 1 AS is_total, count(*) AS transactions, $settlement_amounts
FROM ($applied_deliveries)
GROUP BY GROUPING SETS ((currency, merchant_id), (currency))
