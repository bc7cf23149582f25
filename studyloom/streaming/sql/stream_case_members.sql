-- The batch union, which the stream must end in.
SELECT study_id, case_type, sample_id FROM study_members
