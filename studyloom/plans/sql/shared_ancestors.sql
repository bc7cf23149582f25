-- The types that cover all of a study's samples.
SELECT study_id, ancestor, ancestor_level, n_codes FROM covering_types
