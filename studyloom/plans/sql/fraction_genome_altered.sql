-- The altered share of each sample's segments in its first file.
WITH first_file AS (
    SELECT * FROM segments
    WHERE sample_id <> '' AND chrom <> '' AND loc_start <= loc_end AND seg_mean IS NOT NULL
    QUALIFY (source_id, file_name)
        = first((source_id, file_name)) OVER (PARTITION BY study_id, sample_id ORDER BY ord)
),
counted AS (
    SELECT *, loc_end - loc_start + 1 AS size FROM first_file
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id, chrom, loc_start, loc_end
                               ORDER BY ord) = 1
)
SELECT study_id, sample_id, source_id, sum(size)::BIGINT AS total_bases,
       coalesce(sum(size) FILTER (abs(seg_mean) >= 0.2), 0)::BIGINT AS altered_bases,
       altered_bases / total_bases AS fraction
FROM counted
GROUP BY study_id, sample_id, source_id
