-- What each source offers, wins and alone has.
WITH offers AS (
    SELECT study_id, source_rank, entity_id, ord = min(ord) OVER same_id AS won,
           min(source_rank) OVER same_id = max(source_rank) OVER same_id AS alone
    FROM entity_rows
    WHERE entity = 'sample'
    WINDOW same_id AS (PARTITION BY study_id, entity_id)
)
SELECT study_id, source_rank, source_role, source_id, count(entity_id) AS n_rows,
       count(DISTINCT entity_id) AS n_samples, count(*) FILTER (won) AS n_won,
       count(DISTINCT entity_id) FILTER (alone) AS n_only
FROM listings LEFT JOIN offers USING (study_id, source_rank)
GROUP BY ALL
