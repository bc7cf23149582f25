-- Every clinical cell.
SELECT kind, source_id, file_name, line_no, unnest(names) AS attribute, unnest(cells) AS value
FROM file_rows
WHERE kind IN ('sample', 'patient', 'sheet')
