-- Each request's cancer type.
SELECT study_id, type_of_cancer, count(sample_id) AS n_samples, count(DISTINCT code) AS n_codes,
       count(*) FILTER (NOT matched) AS n_unmatched
FROM merge_requests JOIN study_labels USING (study_id) LEFT JOIN coded_samples USING (study_id)
GROUP BY ALL
