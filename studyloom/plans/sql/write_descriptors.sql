-- The lines of each request's descriptors and case lists.
SELECT study_id, file_name, line_no, line FROM descriptor_text
