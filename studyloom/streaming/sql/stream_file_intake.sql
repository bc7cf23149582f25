-- The status of all files, which the stream must end in.
SELECT study_id, kind, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(received_at)::DATE AS last_day,
       count(*) FILTER (received_at - modified_at > INTERVAL 168 HOUR) AS n_late,
       kind IN ('seg', 'seg_meta') AND count(*) > count(DISTINCT source_id) AS ambiguous
FROM manifest
GROUP BY study_id, kind
