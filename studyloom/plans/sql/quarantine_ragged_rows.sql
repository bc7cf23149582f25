-- Lines that are not as wide as their header.
SELECT kind, source_id, file_name, line_no, n_cells::INT AS n_cells, n_columns::INT AS n_columns,
       CASE WHEN n_cells > n_columns THEN 'long' ELSE 'short' END AS problem
FROM body_lines
WHERE n_cells <> n_columns
