-- Groups of projects, by spreading the smallest id along links.
WITH RECURSIVE ids AS (
    SELECT DISTINCT source_id, unnest([
        's' || nullif(cell['SAMPLE_ID'], ''), 'p' || nullif(cell['PATIENT_ID'], '')
    ]) AS id
    FROM file_rows WHERE kind = 'sample'
),
links AS (SELECT DISTINCT a.source_id, b.source_id AS other FROM ids a JOIN ids b USING (id)),
reached AS (
    SELECT source_id, source_id AS origin FROM ids
    UNION SELECT other, origin FROM reached JOIN links USING (source_id) WHERE origin < other
)
SELECT source_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY source_id
