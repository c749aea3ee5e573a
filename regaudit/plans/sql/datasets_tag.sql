-- Raw datasets tag per run, NULL when absent or empty.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT run_id, nullif(list_filter(tags, lambda x: x.key = 'mlflow.datasets')[-1].value, '') AS datasets_tag_json
FROM r
