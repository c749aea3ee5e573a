-- Versions whose run or experiment is deleted or missing.
WITH versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
cur_runs AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
x AS (SELECT v.name AS model_name, v.version, v.run_id,
             r.lifecycle_stage = 'deleted' AS run_deleted,
             e.experiment_id IS NULL AS experiment_missing,
             coalesce(e.lifecycle_stage = 'deleted', false) AS experiment_deleted
      FROM versions v JOIN cur_runs r ON v.run_id = r.run_id
      LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
      WHERE v.name IN (SELECT name FROM registered_models) AND v.run_id <> '')
SELECT * FROM x WHERE run_deleted OR experiment_missing OR experiment_deleted
