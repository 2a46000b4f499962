SELECT transaction_id, 'update' AS change_type,
       concat_ws(',',
           if(b.status IS DISTINCT FROM a.status, 'status', NULL),
           if(b.last_updated_at IS DISTINCT FROM a.last_updated_at, 'last_updated_at', NULL)
       ) AS changed_fields,
       b.status AS before_status, b.amount AS before_amount, b.last_updated_at AS before_updated_at,
       a.status AS after_status, a.amount AS after_amount, a.last_updated_at AS after_updated_at
FROM transaction_state AS b JOIN ($apply_manual_refunds) AS a USING (transaction_id)
WHERE changed_fields <> ''
