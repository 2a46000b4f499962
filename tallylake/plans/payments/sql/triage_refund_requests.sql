WITH resolved AS (
    SELECT *,
           if(transaction_id IN (SELECT transaction_id FROM transaction_state),
              transaction_id, lower(trim(transaction_id, ' '))) AS meant_id,
           min(request_id) OVER (PARTITION BY transaction_id) AS first_request
    FROM correction_requests
)
SELECT request_id, r.transaction_id, s.transaction_id AS matched_id, status, amount,
       CASE WHEN s.transaction_id IS NULL THEN 'unknown'
            WHEN s.transaction_id <> r.transaction_id THEN 'misspelled'
            WHEN request_id > first_request THEN 'repeated'
            WHEN status IN ('REFUNDED', 'CHARGEBACK') THEN 'already_corrected'
            WHEN status = 'COMPLETED' THEN 'refundable'
            ELSE 'not_a_sale' END AS verdict
FROM resolved AS r LEFT JOIN transaction_state AS s ON s.transaction_id = r.meant_id
