-- The share of profiled samples with each gene amplified or deleted.
SELECT study_id, gene, count(*) AS n_profiled, count(*) FILTER (amount >= 2) AS n_amplified,
       count(*) FILTER (amount <= -2) AS n_deleted,
       (n_amplified + n_deleted) / n_profiled AS frequency
FROM study_cells SEMI JOIN merged_samples USING (study_id, sample_id)
WHERE kind = 'cna' AND used AND gene <> '' AND amount IS NOT NULL
GROUP BY study_id, gene
