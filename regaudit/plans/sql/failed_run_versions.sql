-- Versions of listed models whose landed run did not finish.
WITH versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
cur_runs AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT v.name AS model_name, v.version, v.run_id, r.status AS run_status, r.end_time AS run_end_time, v.current_stage
FROM versions v JOIN cur_runs r ON v.run_id = r.run_id
WHERE v.name IN (SELECT name FROM registered_models) AND r.status IS DISTINCT FROM 'FINISHED'
