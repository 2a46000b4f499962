-- What a row adds to its merchant's net payout.
CASE WHEN status = 'COMPLETED' THEN ($exact_amount)
     WHEN status IN ('REFUNDED', 'CHARGEBACK') THEN -($exact_amount) ELSE 0 END
