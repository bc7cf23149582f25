-- How later columns of a sample differ from the kept one.
WITH calls AS (
    SELECT *, nullif(nullif(value, ''), 'NA') AS made FROM study_cells
    WHERE first_row AND sample_id <> 'Entrez_Gene_Id'
)
SELECT study_id, kind, sample_id, l.source_id, l.kept_source_id,
       count(l.made || k.made) AS n_compared, count(*) FILTER (l.made <> k.made) AS n_different,
       count(l.made) FILTER (k.made IS NULL) AS n_lost
FROM calls l LEFT JOIN (SELECT * FROM calls WHERE used) k USING (study_id, kind, sample_id, gene)
WHERE NOT l.used
GROUP BY ALL
