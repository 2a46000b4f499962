-- Every line of `feed_lines` that is not blank, with its typed fields and the reason why it is at fault, if it is.
WITH documents AS (
    SELECT dt, line, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
    FROM feed_lines
    WHERE regexp_matches(line, '[^ \t\n\r\f\v]')
), texts AS (
    SELECT *,
           json_extract_string(doc, 'event_timestamp') AS happened,
           json_extract_string(doc, 'ingested_at') AS arrived,
           json_type(doc, 'amount') AS amount_type,
           '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS instant
    FROM documents
), events AS (
    SELECT json_extract_string(doc, 'event_id') AS event_id,
           json_extract_string(doc, 'transaction_id') AS transaction_id,
           json_extract_string(doc, 'event_type') AS event_type,
           CASE WHEN regexp_full_match(happened, instant) THEN try_cast(happened AS TIMESTAMPTZ) END AS event_timestamp,
           CASE WHEN regexp_full_match(arrived, instant) THEN try_cast(arrived AS TIMESTAMPTZ) END AS ingested_at,
           json_extract_string(doc, 'merchant_id') AS merchant_id,
           json_extract_string(doc, 'customer_id') AS customer_id,
           CASE WHEN amount_type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, 'amount') AS DOUBLE) END AS amount,
           json_extract_string(doc, 'currency') AS currency,
           json_extract_string(doc, 'payment_method') AS payment_method,
           json_extract_string(doc, 'status') AS status,
           json_extract_string(doc, 'bank_reference_number') AS bank_reference_number,
           json_extract_string(doc, 'routing_details') AS routing_details,
           *
    FROM texts
)
SELECT * EXCLUDE (doc, happened, arrived, amount_type, instant),
       CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN transaction_id IS NULL THEN 'no_transaction_id'
            WHEN happened IS NOT NULL AND event_timestamp IS NULL THEN 'bad_time'
            WHEN arrived IS NOT NULL AND ingested_at IS NULL THEN 'bad_time'
            WHEN amount_type <> 'NULL' AND amount IS NULL THEN 'bad_amount' END AS reason,
       event_id IS NULL OR transaction_id IS NULL AS rejected
FROM events
