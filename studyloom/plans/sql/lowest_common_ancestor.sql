-- The deepest type that covers what each source supplies.
SELECT study_id, source_rank, source_id, n_samples, ancestor, ancestor_level
FROM (SELECT study_id, source_rank, source_id, count(*) AS n_samples
      FROM coded_samples GROUP BY ALL)
LEFT JOIN (SELECT study_id, source_rank, ancestor, ancestor_level, count(*) AS n_samples
           FROM coded_samples JOIN paths USING (code) GROUP BY ALL)
    USING (study_id, source_rank, n_samples)
QUALIFY row_number() OVER (PARTITION BY study_id, source_rank
                           ORDER BY ancestor_level DESC, ancestor) = 1
