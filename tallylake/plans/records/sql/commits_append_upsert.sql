WITH stored AS (SELECT * EXCLUDE (load_no) FROM code_commits QUALIFY load_no < max(load_no) OVER ()),
offered AS (SELECT DISTINCT * EXCLUDE (load_no) FROM code_commits QUALIFY load_no = max(load_no) OVER ()),
updated AS (SELECT id FROM (FROM stored EXCEPT FROM offered) SEMI JOIN offered USING (id))
SELECT *, if(id IN (SELECT id FROM offered), 'unchanged', 'kept') AS outcome FROM stored ANTI JOIN updated USING (id)
UNION ALL
SELECT *, 'updated' FROM offered SEMI JOIN updated USING (id)
UNION ALL
SELECT *, 'inserted' FROM offered ANTI JOIN stored USING (id)
