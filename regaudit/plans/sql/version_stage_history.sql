-- Stage changes of each version between consecutive landed snapshots.
WITH s AS (SELECT DISTINCT name, version, fetched_at, current_stage FROM model_versions),
p AS (SELECT name, version, fetched_at, current_stage,
             lag(current_stage) OVER w AS from_stage, lag(fetched_at) OVER w AS prev_at
      FROM s WINDOW w AS (PARTITION BY name, version ORDER BY fetched_at))
SELECT name AS model_name, version, fetched_at, from_stage, current_stage AS to_stage
FROM p WHERE prev_at IS NOT NULL AND from_stage IS DISTINCT FROM current_stage
