-- How much data each merged sample has.
WITH held AS (
    SELECT study_id, kind, sample_id
    FROM (SELECT DISTINCT study_id, kind, sample_id, variant FROM study_mutations)
    UNION ALL SELECT study_id, kind, cell['Tumor_Sample_Barcode'] FROM study_rows
    WHERE kind = 'fusions'
    UNION ALL SELECT study_id, kind, cell['Sample_Id'] FROM study_rows WHERE kind = 'sv'
    UNION ALL SELECT study_id, kind, cell['ID'] FROM study_rows WHERE kind = 'seg'
    UNION ALL SELECT study_id, kind, name FROM study_columns
    WHERE kind = 'cna' AND n_rows > 0 AND place > 1
)
SELECT study_id, sample_id, count(*) FILTER (kind = 'mutations') AS n_variants,
       count(*) FILTER (kind = 'uncalled') AS n_uncalled,
       count(*) FILTER (kind = 'fusions') AS n_fusion_rows,
       count(*) FILTER (kind = 'sv') AS n_sv_rows, count(*) FILTER (kind = 'seg') AS n_segments,
       count(*) FILTER (kind = 'cna') > 0 AS has_cna
FROM merged_samples LEFT JOIN held USING (study_id, sample_id)
WHERE sample_id <> ''
GROUP BY ALL
