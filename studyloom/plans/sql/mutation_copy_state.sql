-- The segments that cover each mutation, by a plain range join.
SELECT m.study_id, m.sample_id, chromosome, start_position, end_position, reference_allele,
       tumor_seq_allele2, count(DISTINCT ord) AS n_segments,
       first(seg_mean ORDER BY ord) AS seg_mean
FROM called m
LEFT JOIN segments s
  ON s.study_id = m.study_id AND s.sample_id = m.sample_id
 AND regexp_replace(chrom, '^chr', '') = regexp_replace(nullif(chromosome, ''), '^chr', '')
 AND first_base BETWEEN loc_start AND loc_end
WHERE m.sample_id <> ''
GROUP BY ALL
