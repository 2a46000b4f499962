-- How the state `later` differs from the state `earlier`.
WITH compared AS (
    SELECT coalesce(b.transaction_id, a.transaction_id) AS transaction_id,
           CASE WHEN b.transaction_id IS NULL THEN 'insert' WHEN a.transaction_id IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',',
               if(b.merchant_id IS DISTINCT FROM a.merchant_id, 'merchant_id', NULL),
               if(b.customer_id IS DISTINCT FROM a.customer_id, 'customer_id', NULL),
               if(b.amount IS DISTINCT FROM a.amount, 'amount', NULL),
               if(b.currency IS DISTINCT FROM a.currency, 'currency', NULL),
               if(b.payment_method IS DISTINCT FROM a.payment_method, 'payment_method', NULL),
               if(b.status IS DISTINCT FROM a.status, 'status', NULL),
               if(b.last_event_type IS DISTINCT FROM a.last_event_type, 'last_event_type', NULL),
               if(b.last_updated_at IS DISTINCT FROM a.last_updated_at, 'last_updated_at', NULL),
               if(b.bank_reference_number IS DISTINCT FROM a.bank_reference_number, 'bank_reference_number', NULL),
               if(b.routing_details IS DISTINCT FROM a.routing_details, 'routing_details', NULL)
           ) END AS changed_fields,
           b.status AS before_status, b.amount AS before_amount, b.last_updated_at AS before_updated_at,
           a.status AS after_status, a.amount AS after_amount, a.last_updated_at AS after_updated_at
    FROM earlier AS b FULL JOIN later AS a ON b.transaction_id = a.transaction_id
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
