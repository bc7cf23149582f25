-- Row counts with the projects known before October 2024, and with all.
WITH sized AS (
    SELECT study_id,
           (SELECT count(*) FROM file_mutations m
            WHERE m.source_id = p.source_id AND kind = 'mutations') AS n_rows,
           EXISTS (SELECT 1 FROM study_sources s
                   WHERE s.study_id = p.study_id AND s.source_id = p.source_id
                     AND source_role = 'project'
                     AND (added_at IS NULL OR added_at < TIMESTAMP '2024-10-01'))
           AND source_id NOT IN (SELECT source_id FROM source_files
                                 WHERE file_name = 'data_mutations_extended.txt'
                                   AND received_at >= TIMESTAMP '2024-10-01') AS known
    FROM projects p
)
SELECT study_id, count(*) FILTER (NOT known) AS n_new_projects, n_new_projects > 0 AS rebuilt,
       coalesce(sum(n_rows) FILTER (known), 0)::BIGINT AS n_rows_before,
       sum(n_rows)::BIGINT AS n_rows_after
FROM sized
GROUP BY study_id
