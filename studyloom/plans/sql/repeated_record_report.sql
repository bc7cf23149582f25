-- Fusion, structural-variant and segment rows that repeat an earlier one.
WITH contents AS (
    SELECT *, list_sort([[n, cell[n]] FOR n IN names IF cell[n] <> '']) AS content
    FROM study_rows
    WHERE kind IN ('fusions', 'sv', 'seg') AND n_columns > 1
),
ranked AS (
    SELECT *, ord = min(ord) OVER (PARTITION BY study_id, kind, content) AS first_of_study,
           ord = min(ord) OVER (PARTITION BY study_id, kind, content, source_id) AS first_of_project
    FROM contents
)
SELECT study_id, kind, source_id, count(*) AS n_rows, count(*) FILTER (first_of_study) AS n_new,
       count(*) FILTER (NOT first_of_project) AS n_within,
       count(*) FILTER (first_of_project AND NOT first_of_study) AS n_across
FROM ranked
GROUP BY ALL
