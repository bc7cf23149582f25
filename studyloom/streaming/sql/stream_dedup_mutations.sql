-- The batch deduplication, which the stream must end in.
SELECT study_id, sample_id, chromosome, start_position, end_position, reference_allele,
       tumor_seq_allele2, gene, source_id, line_no
FROM kept_mutations
WHERE kind = 'mutations'
