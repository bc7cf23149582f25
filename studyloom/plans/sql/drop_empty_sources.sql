-- The size of each genomic file, and whether a merge keeps it.
SELECT study_id, kind, source_id, file_name, coalesce(n_columns, 0)::INT AS n_columns,
       coalesce(n_rows, 0) AS n_rows, coalesce(contributes, false) AS kept
FROM (SELECT DISTINCT kind, source_id, file_name FROM all_lines
      WHERE held_in IN ('matrix', 'mutation', 'rearrangement', 'segment'))
JOIN projects USING (source_id)
LEFT JOIN study_headers USING (study_id, kind, source_id, file_name)
