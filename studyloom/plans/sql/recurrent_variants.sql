-- Variants of three or more samples.
SELECT chromosome, start_position, end_position, reference_allele, tumor_seq_allele2,
       min(nullif(gene, '')) AS gene, count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT source_id) AS n_sources, count(DISTINCT study_id) AS n_studies
FROM file_mutations LEFT JOIN projects USING (source_id)
WHERE kind = 'mutations' AND '' NOT IN (
    sample_id, chromosome, start_position, end_position, reference_allele, tumor_seq_allele2
)
GROUP BY ALL
HAVING count(DISTINCT sample_id) >= 3
