SELECT * FROM ($good_lines) WHERE dt BETWEEN DATE '2026-01-19' AND DATE '2026-01-22'
