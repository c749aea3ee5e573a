-- Experiments with owner and AutoML tags pulled out.
SELECT experiment_id, name, lifecycle_stage,
  list_filter(tags, lambda x: x.key = 'mlflow.ownerEmail')[-1].value AS owner_email,
  list_filter(tags, lambda x: x.key = '_databricks_automl.table_name')[-1].value AS automl_training_table,
  list_filter(tags, lambda x: x.key = '_databricks_automl.target_col')[-1].value AS automl_target_col
FROM experiments
