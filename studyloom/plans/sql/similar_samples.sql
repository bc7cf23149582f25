-- Similar samples, by counting the shared variants of all pairs.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS size
    FROM (SELECT DISTINCT sample_id, variant FROM file_mutations
          WHERE kind = 'mutations' AND sample_id <> '')
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM held a JOIN held b USING (variant)
WHERE a.sample_id < b.sample_id AND least(a.size, b.size) >= 5
GROUP BY a.sample_id, b.sample_id, a.size, b.size
HAVING 5 * n_shared >= 4 * (a.size + b.size - n_shared)
