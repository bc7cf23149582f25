-- The first row per study and patient.
SELECT study_id, entity_id AS patient_id, cell['SEX'] AS sex, source_id, line_no,
       kept_names AS names, kept_cells AS cells
FROM merged_rows
WHERE entity = 'patient'
