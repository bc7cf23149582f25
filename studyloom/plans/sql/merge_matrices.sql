-- Every delivered cell, and whether the merged matrix uses it.
SELECT study_id, kind, source_rank, source_id, line_no, gene, sample_id, value, used
FROM study_cells
WHERE sample_id <> 'Entrez_Gene_Id'
