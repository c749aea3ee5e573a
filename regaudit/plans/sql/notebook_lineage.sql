-- Per source path: runs, versions and models.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
p AS (SELECT run_id, CASE
        WHEN len(list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.name')) > 0
          THEN list_filter(tags, lambda x: x.key = 'mlflow.source.name')[-1].value
        WHEN len(list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.databricks.notebookPath')) > 0
          THEN list_filter(tags, lambda x: x.key = 'mlflow.databricks.notebookPath')[-1].value
        ELSE '' END AS source_path FROM r),
s AS (SELECT * FROM p WHERE source_path <> ''),
refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> ''),
v AS (SELECT DISTINCT s.source_path, refs.name, refs.version FROM s JOIN refs ON s.run_id = refs.run_id),
rc AS (SELECT source_path, count(*) AS run_count FROM s GROUP BY ALL),
vc AS (SELECT source_path, count(*) AS version_count, count(DISTINCT name) AS model_count FROM v GROUP BY ALL)
SELECT rc.source_path, CAST(run_count AS BIGINT) AS run_count, CAST(coalesce(version_count, 0) AS BIGINT) AS version_count,
       CAST(coalesce(model_count, 0) AS BIGINT) AS model_count
FROM rc LEFT JOIN vc ON rc.source_path = vc.source_path
