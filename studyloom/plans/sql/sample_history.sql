-- Periods of supply, by merging afresh for every day on which a source joined.
WITH days AS (
    SELECT DISTINCT study_id, coalesce(added_at::DATE, DATE '1970-01-01') AS day FROM study_sources
),
winners AS (
    SELECT * FROM days JOIN sample_offers USING (study_id)
    WHERE coalesce(added_at::DATE, DATE '1970-01-01') <= day
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id, day ORDER BY ord) = 1
),
changes AS (
    SELECT * FROM winners
    QUALIFY source_id IS DISTINCT FROM
        lag(source_id) OVER (PARTITION BY study_id, sample_id ORDER BY day)
)
SELECT study_id, sample_id, day AS valid_from,
       lead(day) OVER (PARTITION BY study_id, sample_id ORDER BY day) AS valid_to,
       source_id, oncotree_code
FROM changes
