-- How often each case list names each sample.
SELECT source_id, case_type, sample_id, count(*) AS n_listed FROM file_members GROUP BY ALL
