-- The first row per study and sample.
SELECT study_id, entity_id AS sample_id, cell['PATIENT_ID'] AS patient_id,
       cell['ONCOTREE_CODE'] AS oncotree_code, source_id, line_no, kept_names AS names,
       kept_cells AS cells
FROM merged_rows
WHERE entity = 'sample'
