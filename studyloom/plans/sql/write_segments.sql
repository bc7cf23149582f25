-- The lines of the segment file of each study without competing segment files.
SELECT study_id, file_name, line_no, line
FROM genomic_text
ANTI JOIN ambiguities USING (study_id, kind)
ANTI JOIN unusable_ids USING (study_id)
WHERE kind = 'seg'
