-- Samples that are either listed or backed by data, but not both.
WITH known AS (SELECT study_id, sample_id FROM merged_samples WHERE sample_id <> ''),
with_cna AS (
    SELECT * FROM known
    INTERSECT
    SELECT study_id, name FROM study_columns WHERE kind = 'cna' AND n_rows > 0 AND place > 1
),
with_mutations AS (SELECT * FROM known INTERSECT SELECT study_id, sample_id FROM called),
backed AS (
    SELECT *, 'all' AS case_type FROM known
    UNION ALL SELECT *, 'cna' FROM with_cna
    UNION ALL SELECT *, 'sequenced' FROM with_mutations
    UNION ALL SELECT *, 'cnaseq' FROM with_cna NATURAL JOIN with_mutations
)
SELECT study_id, case_type, sample_id, m.study_id IS NOT NULL AS listed,
       b.study_id IS NOT NULL AS has_data
FROM study_members m FULL JOIN backed b USING (study_id, case_type, sample_id)
WHERE listed <> has_data
