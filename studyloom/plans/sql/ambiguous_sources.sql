-- Projects with competing segment files.
SELECT study_id, source_id, kind, n_files, file_names FROM ambiguities
