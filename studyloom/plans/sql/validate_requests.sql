-- Each request's findings, counted, and its two verdicts.
WITH findings AS (
    SELECT study_id, 'absent' AS problem
    FROM (SELECT DISTINCT study_id, source_id FROM listings)
    ANTI JOIN source_files USING (source_id)
    UNION ALL SELECT study_id, 'ambiguous' FROM ambiguities
    UNION ALL SELECT study_id, 'overlong' FROM overlong
    UNION ALL
    SELECT study_id, 'conflict'
    FROM study_definitions ANTI JOIN attribute_dictionary USING (attribute)
    GROUP BY study_id, entity, attribute
    HAVING count(DISTINCT [display_name, description, datatype, priority]) > 1
    UNION ALL
    SELECT study_id, unnest(['build' FOR build IN value_set])
    FROM value_sets
    WHERE kind = 'seg_meta' AND key = 'reference_genome_id'
)
SELECT study_id,
       count(*) FILTER (problem = 'absent') AS n_absent,
       count(*) FILTER (problem = 'ambiguous') AS n_ambiguous,
       count(*) FILTER (problem = 'overlong') AS n_overlong,
       count(*) FILTER (problem = 'conflict') AS n_conflicts,
       count(*) FILTER (problem = 'build') AS n_builds,
       n_ambiguous = 0 AND n_overlong = 0 AS ok,
       ok AND n_conflicts = 0 AND n_builds <= 1 AS ok_strict
FROM merge_requests LEFT JOIN findings USING (study_id)
GROUP BY study_id
