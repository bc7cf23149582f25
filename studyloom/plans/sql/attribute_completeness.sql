-- How the cells of each merged column are filled.
WITH cells AS (
    SELECT *, value NOT IN ('', 'NA') AS filled,
           count(*) OVER (PARTITION BY study_id, entity, attribute, value) AS n_alike
    FROM (SELECT study_id, entity, unnest(kept_names) AS attribute, unnest(kept_cells) AS value
          FROM merged_rows)
)
SELECT study_id, entity, attribute, n_rows, n_rows - count(*) AS n_missing,
       count(*) FILTER (value = '') AS n_empty, count(*) FILTER (value = 'NA') AS n_na,
       count(*) FILTER (filled) AS n_filled, count(DISTINCT value) FILTER (filled) AS n_distinct,
       first(value ORDER BY n_alike DESC, value) FILTER (filled) AS top_value
FROM cells
JOIN (SELECT study_id, entity, count(*) AS n_rows FROM merged_rows GROUP BY ALL)
    USING (study_id, entity)
GROUP BY study_id, entity, attribute, n_rows
