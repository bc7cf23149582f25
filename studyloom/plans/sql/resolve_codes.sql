-- Each merged sample's resolved code.
SELECT study_id, sample_id, oncotree_code AS raw_code, code, level, matched
FROM coded_samples JOIN tree USING (code)
