-- Valid mutation rows, typed.
SELECT study_id, kind, source_id, line_no, sample_id, nullif(gene, '') AS gene, chromosome,
       first_base AS start_position, last_base AS end_position, reference_allele, tumor_seq_allele2,
       nullif(variant_classification, '') AS variant_classification, t_ref_count, t_alt_count,
       allele_fraction
FROM study_mutations
WHERE '' NOT IN (sample_id, chromosome, reference_allele, tumor_seq_allele2)
  AND first_base <= last_base
