-- The members of the merged case lists.
SELECT study_id, case_type, sample_id, n_sources FROM study_members
