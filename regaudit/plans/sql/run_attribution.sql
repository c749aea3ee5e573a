-- Who and what trained each run, from run tags without defaults.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT run_id,
  list_filter(tags, lambda x: x.key = 'mlflow.user')[-1].value AS mlflow_user,
  list_filter(tags, lambda x: x.key = 'mlflow.databricks.notebookPath')[-1].value AS mlflow_notebook_path,
  list_filter(tags, lambda x: x.key = 'mlflow.databricks.jobID')[-1].value AS job_id,
  list_filter(tags, lambda x: x.key = 'mlflow.databricks.jobRunID')[-1].value AS job_run_id,
  list_filter(tags, lambda x: x.key = 'mlflow.databricks.cluster.id')[-1].value AS cluster_id
FROM r
