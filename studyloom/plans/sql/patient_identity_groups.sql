-- Groups of patient ids, by spreading the smallest id along links.
WITH RECURSIVE ids AS (
    SELECT DISTINCT cell['PATIENT_ID'] AS patient_id, cell['SAMPLE_ID'] AS sample_id
    FROM file_rows WHERE kind IN ('sample', 'sheet') AND patient_id <> '' AND sample_id <> ''
),
links AS (
    SELECT DISTINCT a.patient_id, b.patient_id AS other FROM ids a JOIN ids b USING (sample_id)
),
reached AS (
    SELECT patient_id, patient_id AS origin FROM ids
    UNION SELECT other, origin FROM reached JOIN links USING (patient_id) WHERE origin < other
),
grouped AS (SELECT patient_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT patient_id, group_id, n_patient_ids, n_samples
FROM grouped
JOIN (SELECT group_id, count(DISTINCT patient_id) AS n_patient_ids,
             count(DISTINCT sample_id) AS n_samples
      FROM grouped JOIN ids USING (patient_id) GROUP BY ALL) USING (group_id)
