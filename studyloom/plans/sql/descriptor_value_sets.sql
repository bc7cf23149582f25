-- The distinct values of each key.
SELECT study_id, kind, key, value_set, n_sources FROM value_sets
