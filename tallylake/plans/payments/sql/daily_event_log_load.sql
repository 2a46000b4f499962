SELECT * EXCLUDE (dt) FROM ($good_lines) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt) = 1
