-- Samples and patients at every type above them.
SELECT study_id, ancestor AS code, ancestor_level AS level,
       count(*) FILTER (distance = 0) AS n_direct, count(*) AS n_samples,
       count(DISTINCT nullif(patient_id, '')) AS n_patients, count(*) / max(n_merged) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY study_id) AS n_merged FROM coded_samples)
JOIN paths USING (code)
GROUP BY study_id, ancestor, ancestor_level
