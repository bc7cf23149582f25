-- What deduplication does to each project.
SELECT study_id, r.source_id, count(*) AS n_rows,
       count(*) FILTER (r.source_id = k.source_id AND r.line_no = k.line_no) AS n_kept,
       count(*) FILTER (r.source_id = k.source_id AND r.line_no <> k.line_no) AS n_within,
       count(*) FILTER (r.source_id <> k.source_id) AS n_across,
       count(*) FILTER (r.t_alt_count <> k.t_alt_count) AS n_changed
FROM called r JOIN kept_mutations k USING (study_id, kind, sample_id, variant)
WHERE r.n_columns > 1
GROUP BY ALL
