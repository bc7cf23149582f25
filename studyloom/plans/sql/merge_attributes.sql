-- The first definition of each column.
SELECT study_id, entity, attribute, source_id, display_name, description, datatype, priority
FROM first_definitions
