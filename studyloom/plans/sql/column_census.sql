-- The column names of each study and kind.
SELECT study_id, kind, name AS column_name,
       row_number() OVER (PARTITION BY study_id, kind ORDER BY min(ord))::INT AS position,
       count(*) AS n_files, arg_min(source_id, ord) AS first_source_id
FROM study_columns
WHERE kind NOT IN ('cna', 'ascna')
GROUP BY study_id, kind, name
