-- The dense merged matrices.
SELECT study_id, kind, gene, sample_id, value, filled FROM dense_cells
