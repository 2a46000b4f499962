WITH documents AS (
    SELECT dt, CASE WHEN json_valid(line) THEN line END AS doc FROM payment_lines
), fields AS (
    SELECT dt, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM documents WHERE json_type(doc) = 'OBJECT'
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS line_count, min(dt) AS first_dt, max(dt) AS last_dt,
       field IN ('event_id', 'transaction_id', 'event_type', 'event_timestamp', 'ingested_at', 'merchant_id',
                 'customer_id', 'amount', 'currency', 'payment_method', 'status') AS in_base_schema
FROM fields
GROUP BY 1, 2
