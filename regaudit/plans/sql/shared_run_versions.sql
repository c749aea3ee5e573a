-- Runs registered as two or more model versions.
WITH refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> '')
SELECT run_id, CAST(count(*) AS BIGINT) AS version_count, CAST(count(DISTINCT name) AS BIGINT) AS model_count,
       list_sort(list(DISTINCT name)) AS models
FROM refs GROUP BY run_id HAVING count(*) >= 2
