SELECT * REPLACE (load_no::BIGINT AS load_no) FROM code_commits
