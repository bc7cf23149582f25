-- Every line of the folders that pass the strict rules, less the repeated mutations.
WITH disputed AS (
    SELECT study_id
    FROM study_definitions ANTI JOIN attribute_dictionary USING (attribute)
    GROUP BY study_id, entity, attribute
    HAVING count(DISTINCT [display_name, description, datatype, priority]) > 1
    UNION
    SELECT study_id FROM value_sets
    WHERE kind = 'seg_meta' AND key = 'reference_genome_id' AND len(value_set) > 1
),
repeats AS (
    SELECT study_id, kind, row_no + 1 AS line_no
    FROM merged_records ANTI JOIN kept_mutations USING (study_id, kind, source_id, line_no)
    WHERE kind IN ('mutations', 'uncalled')
)
SELECT study_id, file_name,
       row_number() OVER (PARTITION BY study_id, file_name ORDER BY line_no) AS line_no, line
FROM (
    SELECT study_id, file_name, line_no, line FROM clinical_text
    UNION ALL
    SELECT study_id, file_name, line_no, line
    FROM genomic_text ANTI JOIN repeats USING (study_id, kind, line_no)
    UNION ALL SELECT study_id, file_name, line_no, line FROM descriptor_text
)
SEMI JOIN accepted USING (study_id)
ANTI JOIN disputed USING (study_id)
