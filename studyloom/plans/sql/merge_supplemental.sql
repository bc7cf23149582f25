-- The first sheet row per study and id.
SELECT study_id, entity, entity_id, source_id, line_no, kept_names AS names, kept_cells AS cells
FROM entity_rows
WHERE kind = 'sheet'
QUALIFY row_number() OVER (PARTITION BY study_id, entity, entity_id ORDER BY ord) = 1
