-- The batch merge, which the stream must end in.
SELECT study_id, sample_id, patient_id, oncotree_code, source_rank, source_id, line_no
FROM merged_samples
