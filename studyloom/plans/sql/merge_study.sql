-- Every line of the folder of every accepted request.
SELECT *
FROM (
    SELECT study_id, file_name, line_no, line FROM clinical_text
    UNION ALL SELECT study_id, file_name, line_no, line FROM genomic_text
    UNION ALL SELECT study_id, file_name, line_no, line FROM descriptor_text
)
SEMI JOIN accepted USING (study_id)
