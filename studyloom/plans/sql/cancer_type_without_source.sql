-- Labels with each source left out in turn.
WITH sources AS (SELECT DISTINCT study_id, source_rank, source_id FROM coded_samples),
rest AS (
    SELECT DISTINCT study_id, s.source_rank, code
    FROM sources s JOIN coded_samples o USING (study_id)
    WHERE o.source_rank <> s.source_rank
),
labels AS (
    SELECT study_id, source_rank,
           coalesce(nullif(lower(first(ancestor ORDER BY ancestor_level DESC, ancestor)), 'tissue'),
                    'mixed') AS type_without
    FROM (SELECT study_id, source_rank, count(*) AS n FROM rest GROUP BY ALL)
    LEFT JOIN (SELECT study_id, source_rank, ancestor, ancestor_level, count(*) AS n
               FROM rest JOIN paths USING (code) GROUP BY ALL) USING (study_id, source_rank, n)
    GROUP BY ALL
)
SELECT study_id, source_rank, source_id, type_of_cancer, type_without,
       coalesce(type_without <> type_of_cancer, false) AS broadens
FROM sources JOIN study_labels USING (study_id) LEFT JOIN labels USING (study_id, source_rank)
