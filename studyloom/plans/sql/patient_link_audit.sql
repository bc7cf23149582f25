-- Patients found on one side only.
SELECT study_id, patient_id,
       CASE WHEN n IS NULL THEN 'no_samples' ELSE 'no_patient_row' END AS problem,
       coalesce(n, 0) AS n_samples
FROM (SELECT study_id, patient_id, count(*) AS n FROM merged_samples GROUP BY ALL)
FULL JOIN (SELECT study_id, entity_id AS patient_id, ord FROM merged_rows WHERE entity = 'patient')
    USING (study_id, patient_id)
WHERE patient_id <> '' AND (n IS NULL OR ord IS NULL)
