-- Each clinical file's column definitions.
SELECT * FROM file_definitions
