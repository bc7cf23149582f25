-- The filled cells of each merged sample and its patient that fit their datatype.
WITH samples AS (
    SELECT study_id, entity_id AS sample_id, nullif(cell['PATIENT_ID'], '') AS patient_id
    FROM merged_rows
    WHERE entity = 'sample' AND entity_id <> ''
),
typed AS (
    SELECT s.*, entity, attribute, datatype,
           CASE WHEN datatype NOT IN ('NUMBER', 'BOOLEAN') THEN value END AS text_value,
           CASE WHEN datatype = 'NUMBER' THEN try_cast(regexp_extract(value,
               '^-?[0-9]{1,12}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?$') AS DOUBLE) END AS number_value,
           CASE WHEN datatype = 'BOOLEAN' THEN CASE translate(value, 'TRUEFALS', 'truefals')
               WHEN 'true' THEN true WHEN 'false' THEN false END END AS boolean_value
    FROM (SELECT *, unnest(kept_names) AS attribute, unnest(kept_cells) AS value FROM merged_rows) c
    JOIN final_definitions USING (study_id, entity, attribute)
    JOIN samples s
      ON s.study_id = c.study_id AND entity_id = if(entity = 'sample', sample_id, patient_id)
    WHERE value NOT IN ('', 'NA')
)
SELECT * FROM typed
WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR boolean_value IS NOT NULL
