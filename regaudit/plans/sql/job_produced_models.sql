-- Per scheduled job: runs, versions and sorted model names.
WITH r AS (SELECT run_id, list_filter(tags, lambda x: x.key = 'mlflow.databricks.jobID')[-1].value AS job_id FROM runs
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
j AS (SELECT * FROM r WHERE job_id IS NOT NULL AND job_id <> ''),
refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> ''),
v AS (SELECT DISTINCT j.job_id, refs.name, refs.version FROM j JOIN refs ON j.run_id = refs.run_id),
rc AS (SELECT job_id, count(*) AS run_count FROM j GROUP BY job_id),
vc AS (SELECT job_id, count(*) AS version_count, list_sort(list(DISTINCT name)) AS models FROM v GROUP BY job_id)
SELECT rc.job_id, CAST(run_count AS BIGINT) AS run_count, CAST(coalesce(version_count, 0) AS BIGINT) AS version_count,
       coalesce(models, []::VARCHAR[]) AS models
FROM rc LEFT JOIN vc ON rc.job_id = vc.job_id
