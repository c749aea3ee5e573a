-- Experiment name, owner and AutoML tags per run; missing experiments give NULLs.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT r.run_id, r.experiment_id AS run_experiment_id, e.name AS run_experiment_name,
  list_filter(e.tags, lambda x: x.key = 'mlflow.ownerEmail')[-1].value AS experiment_owner_email,
  list_filter(e.tags, lambda x: x.key = '_databricks_automl.table_name')[-1].value AS automl_training_table,
  list_filter(e.tags, lambda x: x.key = '_databricks_automl.target_col')[-1].value AS automl_target_col
FROM r LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
