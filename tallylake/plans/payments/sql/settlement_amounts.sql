-- The three amounts of a settlement report.
sum(if(status = 'COMPLETED', $exact_amount, 0))::DOUBLE AS completed_amount,
sum(if(status IN ('REFUNDED', 'CHARGEBACK'), $exact_amount, 0))::DOUBLE AS corrected_amount,
sum($payout)::DOUBLE AS net_payout
