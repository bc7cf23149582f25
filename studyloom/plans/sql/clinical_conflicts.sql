-- Values of losing rows that differ from the winner's.
SELECT study_id, entity, entity_id, attribute, l.source_rank, l.source_id, l.file_name, l.line_no,
       w.kept_cells[list_position(w.kept_names, attribute)] AS kept_value, lost_value
FROM (SELECT *, unnest(kept_names) AS attribute, unnest(kept_cells) AS lost_value
      FROM entity_rows) l
JOIN merged_rows w USING (study_id, entity, entity_id)
WHERE lost_value <> '' AND lost_value IS DISTINCT FROM kept_value
