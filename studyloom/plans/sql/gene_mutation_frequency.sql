-- The share of sequenced samples with each gene mutated.
SELECT study_id, gene, count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT (sample_id, variant)) AS n_mutations, n_sequenced,
       n_samples / n_sequenced AS frequency
FROM called
JOIN (SELECT study_id, sample_id, count(*) OVER (PARTITION BY study_id) AS n_sequenced
      FROM study_members WHERE case_type = 'sequenced') USING (study_id, sample_id)
WHERE gene <> '' AND variant_classification IS DISTINCT FROM 'Silent'
GROUP BY study_id, gene, n_sequenced
