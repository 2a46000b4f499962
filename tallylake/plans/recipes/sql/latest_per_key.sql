SELECT DISTINCT * FROM code_commits QUALIFY load_no = max(load_no) OVER (PARTITION BY id)
