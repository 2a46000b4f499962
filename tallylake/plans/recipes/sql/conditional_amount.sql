SELECT transaction_id, merchant_id,
       if(status = 'COMPLETED', $exact_amount, 0)::DOUBLE AS completed_amount,
       if(status IN ('REFUNDED', 'CHARGEBACK'), $exact_amount, 0)::DOUBLE AS corrected_amount
FROM transaction_state
