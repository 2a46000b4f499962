SELECT merchant_id, $settlement_amounts FROM ($daily_payment_load) GROUP BY merchant_id
