-- The ten most often mutated genes at each type.
SELECT ancestor AS code,
       row_number() OVER (PARTITION BY ancestor ORDER BY count(DISTINCT sample_id) DESC, gene)::INT
           AS gene_rank,
       gene, count(DISTINCT sample_id) AS n_samples
FROM coded_samples JOIN paths USING (code) JOIN called USING (study_id, sample_id)
WHERE sample_id <> '' AND gene <> '' AND variant_classification IS DISTINCT FROM 'Silent'
GROUP BY ancestor, gene
QUALIFY gene_rank <= 10
