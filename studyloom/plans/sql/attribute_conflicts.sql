-- Fields in which a file departs from the final definition.
SELECT *
FROM (
    SELECT study_id, entity, attribute, source_id,
           unnest(['display_name', 'description', 'datatype', 'priority']) AS field,
           unnest([f.display_name, f.description, f.datatype, f.priority]) AS expected,
           unnest([s.display_name, s.description, s.datatype, s.priority]) AS actual,
           from_dictionary AS in_dictionary
    FROM study_definitions s JOIN final_definitions f USING (study_id, entity, attribute)
)
WHERE expected <> actual
