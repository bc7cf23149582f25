-- The lines of each study's two matrices.
SELECT study_id, file_name, line_no, line FROM genomic_text WHERE kind IN ('cna', 'ascna')
