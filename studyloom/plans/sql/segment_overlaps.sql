-- Overlaps, by comparing all segments of a sample and chromosome.
WITH valid AS (
    SELECT * FROM segments WHERE sample_id <> '' AND chrom <> '' AND loc_start <= loc_end
),
stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY study_id, sample_id, chrom ORDER BY edge) - edge AS size
    FROM (SELECT DISTINCT study_id, sample_id, chrom, unnest([loc_start, loc_end + 1]) AS edge
          FROM valid)
),
doubled AS (
    SELECT study_id, sample_id, chrom, edge, size
    FROM stretches JOIN valid USING (study_id, sample_id, chrom)
    WHERE edge BETWEEN loc_start AND loc_end
    GROUP BY study_id, sample_id, chrom, edge, size
    HAVING count(*) > 1
)
SELECT *
FROM (
    SELECT study_id, sample_id, chrom, count(DISTINCT a.ord) AS n_segments,
           count(DISTINCT a.ord) FILTER (
               a.ord <> b.ord AND a.loc_start <= b.loc_end AND b.loc_start <= a.loc_end
           ) AS n_overlapping
    FROM valid a JOIN valid b USING (study_id, sample_id, chrom)
    GROUP BY ALL
)
JOIN (SELECT study_id, sample_id, chrom, sum(size)::BIGINT AS overlap_bases
      FROM doubled GROUP BY ALL) USING (study_id, sample_id, chrom)
