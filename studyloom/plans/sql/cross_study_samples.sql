-- Samples of several studies.
SELECT sample_id, count(*) AS n_studies, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT nullif(patient_id, '')) AS n_patient_ids, count(DISTINCT code) AS n_codes,
       n_patient_ids <= 1 AND n_codes <= 1 AS consistent
FROM coded_samples
WHERE sample_id <> ''
GROUP BY sample_id
HAVING count(*) > 1
