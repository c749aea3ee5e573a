-- Runs whose mlflow.source.type tag is exactly NOTEBOOK.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT run_id, experiment_id, status, user_id, start_time FROM r
WHERE list_filter(tags, lambda x: x.key = 'mlflow.source.type')[-1].value = 'NOTEBOOK'
