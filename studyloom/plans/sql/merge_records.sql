-- Record rows aligned by column name.
SELECT * FROM merged_records WHERE kind <> 'seg'
