-- Every matrix cell.
SELECT kind, source_id, line_no, gene, sample_id, value FROM file_cells
