-- Merged project cells that do not fit their datatype.
SELECT study_id, entity, entity_id, attribute, datatype, value, source_id
FROM (SELECT *, unnest(kept_names) AS attribute, unnest(kept_cells) AS value
      FROM merged_rows WHERE kind <> 'sheet')
JOIN final_definitions USING (study_id, entity, attribute)
WHERE value NOT IN ('', 'NA') AND NOT CASE datatype
    WHEN 'NUMBER' THEN regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?')
    WHEN 'BOOLEAN' THEN translate(value, 'TRUEFALS', 'truefals') IN ('true', 'false')
    ELSE true END
