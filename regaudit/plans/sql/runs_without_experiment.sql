-- Runs whose experiment is not landed, with dependent versions.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> '')
SELECT r.run_id, r.experiment_id, CAST((SELECT count(*) FROM refs WHERE refs.run_id = r.run_id) AS BIGINT) AS version_count
FROM r WHERE r.experiment_id NOT IN (SELECT experiment_id FROM experiments)
