-- Every descriptor field.
SELECT kind, source_id, file_name, line_no, key, value FROM fields
