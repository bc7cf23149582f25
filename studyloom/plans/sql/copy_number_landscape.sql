-- The samples measured, gained and lost at each end of a segment, kept where the counts change.
WITH first_file AS (
    SELECT * FROM segments
    WHERE sample_id <> '' AND chrom <> '' AND loc_start <= loc_end AND seg_mean IS NOT NULL
    QUALIFY (source_id, file_name)
        = first((source_id, file_name)) OVER (PARTITION BY study_id, sample_id ORDER BY ord)
),
counted AS (
    SELECT *, regexp_replace(chrom, '^chr', '') AS bare FROM first_file
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id, chrom, loc_start, loc_end
                               ORDER BY ord) = 1
),
levels AS (
    SELECT p.study_id, p.bare, place,
           [count(DISTINCT sample_id), count(DISTINCT sample_id) FILTER (seg_mean >= 0.2),
            count(DISTINCT sample_id) FILTER (seg_mean <= -0.2)] AS n
    FROM (SELECT DISTINCT study_id, bare, unnest([loc_start, loc_end + 1]) AS place FROM counted) p
    LEFT JOIN counted c
      ON c.study_id = p.study_id AND c.bare = p.bare AND place BETWEEN loc_start AND loc_end
    GROUP BY p.study_id, p.bare, place
),
changes AS (
    SELECT * FROM levels
    QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY study_id, bare ORDER BY place)
)
SELECT study_id, bare AS chrom, place AS loc_start,
       lead(place) OVER (PARTITION BY study_id, bare ORDER BY place) - 1 AS loc_end,
       n[1] AS n_measured, n[2] AS n_gained, n[3] AS n_lost,
       n[2] / n[1] AS gain_frequency, n[3] / n[1] AS loss_frequency
FROM changes
QUALIFY n[1] > 0
