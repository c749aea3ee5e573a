-- Rule violations per landed table.
WITH rm AS (SELECT count(*) AS t, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registered_models)) AS rep FROM registered_models),
mv AS (SELECT count(*) AS t, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_versions)) AS rep,
              count(*) FILTER (WHERE NOT coalesce(regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*'), false)) AS inv,
              count(*) FILTER (WHERE name NOT IN (SELECT name FROM registered_models)) AS unk,
              count(*) FILTER (WHERE run_id <> '' AND run_id NOT IN (SELECT run_id FROM runs)) AS miss
       FROM model_versions),
ru AS (SELECT count(*) AS t, count(*) - (SELECT count(*) FROM (SELECT DISTINCT run_id, fetched_at FROM runs)) AS rep,
              count(*) FILTER (WHERE fetched_at < (SELECT max(fetched_at) FROM runs r2 WHERE r2.run_id = runs.run_id)) AS sup,
              count(*) FILTER (WHERE experiment_id NOT IN (SELECT experiment_id FROM experiments)) AS unk
       FROM runs),
ex AS (SELECT count(*) AS t, count(*) FILTER (WHERE tags IS NULL OR len(tags) = 0) AS untagged FROM experiments),
ar AS (SELECT count(*) AS t, count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM runs)) AS unk FROM artifacts),
fe AS (SELECT count(*) AS t, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_errors)) AS rep FROM fetch_errors)
SELECT 'registered_models' AS table_name, 'repeated_row' AS rule, CAST(rep AS BIGINT) AS bad_rows, CAST(t AS BIGINT) AS total_rows FROM rm
UNION ALL SELECT 'model_versions', 'repeated_row', rep, t FROM mv
UNION ALL SELECT 'model_versions', 'invalid_version', inv, t FROM mv
UNION ALL SELECT 'model_versions', 'unknown_model', unk, t FROM mv
UNION ALL SELECT 'model_versions', 'missing_run', miss, t FROM mv
UNION ALL SELECT 'runs', 'repeated_row', rep, t FROM ru
UNION ALL SELECT 'runs', 'superseded_snapshot', sup, t FROM ru
UNION ALL SELECT 'runs', 'unknown_experiment', unk, t FROM ru
UNION ALL SELECT 'experiments', 'untagged', untagged, t FROM ex
UNION ALL SELECT 'artifacts', 'unknown_run', unk, t FROM ar
UNION ALL SELECT 'fetch_errors', 'repeated_row', rep, t FROM fe
