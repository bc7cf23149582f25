-- The lines of each study's mutation, fusion and structural-variant files.
SELECT study_id, file_name, line_no, line
FROM genomic_text
WHERE kind IN ('mutations', 'uncalled', 'fusions', 'sv')
