WITH totals AS (
    SELECT transaction_id,
           count(*) FILTER (status = 'COMPLETED') AS sales,
           count(*) FILTER (status IN ('REFUNDED', 'CHARGEBACK')) AS corrections,
           coalesce(sum($exact_amount) FILTER (status = 'COMPLETED' AND amount > 0), 0) AS sold,
           sum($exact_amount) FILTER (status IN ('REFUNDED', 'CHARGEBACK')) AS corrected
    FROM ($known_events)
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT transaction_id, sales, corrections,
       sold::DOUBLE AS sale_amount, corrected::DOUBLE AS corrected_amount, (corrected - sold)::DOUBLE AS excess_amount
FROM totals
WHERE corrected > sold
