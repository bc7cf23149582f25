-- The full merge, compared with that of the sources listed before July 2024.
SELECT study_id, sample_id, patient_id, oncotree_code, source_id, line_no,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN earlier <> source_id THEN 'update'
            ELSE 'keep' END AS action
FROM merged_samples
LEFT JOIN (SELECT study_id, sample_id, arg_min(source_id, ord) AS earlier FROM sample_offers
           WHERE added_at IS NULL OR added_at < TIMESTAMP '2024-07-01' GROUP BY ALL)
    USING (study_id, sample_id)
