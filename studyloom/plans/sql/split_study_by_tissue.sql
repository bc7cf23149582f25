-- The merged table files, cut to the samples and patients of each tissue.
WITH owners AS (
    SELECT study_id, sample_id, patient_id,
           coalesce(arg_min(ancestor, distance) FILTER (ancestor_level = 1), 'TISSUE') AS tissue
    FROM coded_samples JOIN paths USING (code)
    WHERE sample_id <> ''
    GROUP BY study_id, sample_id, patient_id
),
folders AS (
    SELECT study_id, tissue, list(sample_id) AS samples,
           list(patient_id) FILTER (patient_id <> '') AS patients
    FROM owners
    GROUP BY ALL
),
cut AS (
    SELECT *, [n FOR n IN range(2, len(header) + 1) IF header[n] IN samples] AS slots
    FROM published_tables JOIN folders USING (study_id)
)
SELECT study_id, tissue, file_name,
       row_number() OVER (PARTITION BY study_id, tissue, file_name ORDER BY line_no) AS line_no,
       if(is_matrix, array_to_string(list_select(written, [1] || slots), chr(9)), line) AS line
FROM cut
WHERE if(is_matrix, len(slots) > 0,
         NOT is_row OR list_contains(if(kind = 'patient', patients, samples), owner))
