-- Runs and distinct launching users per experiment (exact here).
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT experiment_id, CAST(count(*) AS BIGINT) AS run_count, CAST(count(DISTINCT user_id) AS BIGINT) AS approx_users
FROM r GROUP BY experiment_id
