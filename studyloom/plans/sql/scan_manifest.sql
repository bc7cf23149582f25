-- The recognised files of each study.
SELECT study_id, source_rank, source_id, file_name, kind, size_bytes FROM manifest
