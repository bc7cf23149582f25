-- The genome builds that each study's files claim.
WITH claims AS (
    SELECT study_id, kind, source_id, trim(cell['NCBI_Build'], ' ') AS stated
    FROM study_rows
    WHERE kind IN ('mutations', 'uncalled')
    UNION ALL
    SELECT study_id, kind, source_id, trim(value, ' ')
    FROM fields JOIN projects USING (source_id)
    WHERE kind = 'seg_meta' AND key = 'reference_genome_id'
),
counts AS (
    SELECT study_id, kind,
           CASE WHEN lower(stated) IN ('hg19', 'grch37', 'b37', '37') THEN 'hg19'
                WHEN lower(stated) IN ('hg38', 'grch38', 'b38', '38') THEN 'hg38'
                ELSE stated END AS build,
           count(DISTINCT source_id) AS n_sources, count(*) AS n_claims
    FROM claims
    WHERE stated NOT IN ('', 'NA')
    GROUP BY ALL
)
SELECT *, count(DISTINCT build) OVER (PARTITION BY study_id) > 1 AS mixed FROM counts
