SELECT $event_as_state
FROM ($good_lines)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, event_timestamp DESC NULLS LAST, event_id DESC) = 1
