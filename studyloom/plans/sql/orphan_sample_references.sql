-- Named samples that the merged sample table lacks.
WITH named AS (
    SELECT study_id, kind, source_id,
           cell[CASE kind WHEN 'sv' THEN 'Sample_Id' WHEN 'seg' THEN 'ID'
                          ELSE 'Tumor_Sample_Barcode' END] AS sample_id
    FROM study_rows
    WHERE kind IN ('mutations', 'uncalled', 'fusions', 'sv', 'seg')
    UNION
    SELECT study_id, kind, source_id, name FROM study_columns
    WHERE kind IN ('cna', 'ascna') AND place > 1 AND name <> 'Entrez_Gene_Id'
    UNION
    SELECT study_id, kind, source_id, sample_id FROM file_members JOIN projects USING (source_id)
)
SELECT *, (SELECT min(m.sample_id) FROM merged_samples m
           WHERE m.study_id = o.study_id
             AND upper(trim(m.sample_id, ' ')) = upper(trim(o.sample_id, ' '))) AS near_match
FROM (
    SELECT study_id, kind, sample_id, count(*) AS n_sources
    FROM named ANTI JOIN merged_samples USING (study_id, sample_id)
    WHERE sample_id <> ''
    GROUP BY ALL
) o
