-- The lines of each study's patient file.
SELECT study_id, file_name, line_no, line FROM clinical_text WHERE entity = 'patient'
