-- Per experiment, the five active runs with the highest finite auc.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
v AS (SELECT experiment_id, run_id, list_filter(metrics, lambda x: x.key = 'auc')[-1].value AS value
      FROM r WHERE lifecycle_stage = 'active')
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, run_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY value DESC, run_id ASC) AS rank
  FROM v WHERE value IS NOT NULL AND isfinite(value)) WHERE rank <= 5
