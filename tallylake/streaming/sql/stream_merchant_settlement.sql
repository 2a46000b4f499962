SELECT merchant_id, count(*) AS transactions, $settlement_amounts FROM ($applied_deliveries) GROUP BY merchant_id
