-- The commits that the warehouse reader has been pinned to.
SELECT batch_id FROM table_commits WHERE summary['pinned.by'] = 'warehouse'
