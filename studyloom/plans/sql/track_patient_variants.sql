-- Every called variant of a patient with several samples, in each of those samples.
WITH members AS (
    SELECT study_id, patient_id, sample_id,
           count(*) OVER (PARTITION BY study_id, patient_id) AS n_samples
    FROM merged_samples
    WHERE sample_id <> '' AND patient_id <> ''
    QUALIFY n_samples > 1
),
variants AS (
    SELECT study_id, patient_id, variant, count(DISTINCT sample_id) AS n_called
    FROM called JOIN members USING (study_id, sample_id)
    GROUP BY ALL
),
evidence AS (
    SELECT study_id, sample_id, variant, kind, allele_fraction FROM study_mutations
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id, variant
                               ORDER BY kind = 'uncalled', source_rank, line_no) = 1
)
SELECT study_id, patient_id, sample_id, variant[1] AS chromosome, variant[2] AS start_position,
       variant[3] AS end_position, variant[4] AS reference_allele, variant[5] AS tumor_seq_allele2,
       CASE kind WHEN 'mutations' THEN 'called' ELSE coalesce(kind, 'unreported') END AS status,
       allele_fraction, n_called, n_samples
FROM variants
JOIN members USING (study_id, patient_id)
LEFT JOIN evidence USING (study_id, sample_id, variant)
