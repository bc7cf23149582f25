-- Every record and segment row.
SELECT kind, source_id, file_name, line_no, names, cells
FROM file_rows
WHERE kind IN ('mutations', 'uncalled', 'fusions', 'sv', 'seg')
