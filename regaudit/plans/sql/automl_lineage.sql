-- Versions trained in AutoML experiments with the training table and target.
WITH models AS (
  SELECT name, description FROM registered_models
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC) = 1),
versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
listed AS (SELECT v.* FROM versions v JOIN models m ON v.name = m.name
           WHERE v.name NOT IN (SELECT key FROM fetch_errors WHERE entity = 'versions')),
first_bad AS (SELECT name, min(list_pos) AS bad_pos FROM listed WHERE n IS NULL GROUP BY name),
usable AS (SELECT l.* FROM listed l LEFT JOIN first_bad b ON l.name = b.name
           WHERE l.n IS NOT NULL AND (b.bad_pos IS NULL OR l.list_pos < b.bad_pos)),
cur_runs AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
failed_runs AS (SELECT key AS run_id, message FROM fetch_errors WHERE entity = 'run'
                QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1),
resolved AS (SELECT * FROM cur_runs WHERE run_id NOT IN (SELECT run_id FROM failed_runs)),
x AS (SELECT u.name AS model_name, u.n AS version_number, u.run_id,
             list_filter(e.tags, lambda t: t.key = '_databricks_automl.table_name')[-1].value AS training_table,
             list_filter(e.tags, lambda t: t.key = '_databricks_automl.target_col')[-1].value AS target_col
      FROM usable u JOIN resolved r ON u.run_id = r.run_id LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
      WHERE u.run_id <> '')
SELECT * FROM x WHERE training_table IS NOT NULL AND training_table <> ''
