-- Count, min, max and mean duration of finished runs per experiment.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT experiment_id, CAST(count(*) AS BIGINT) AS run_count, min(end_time - start_time) AS min_ms,
       max(end_time - start_time) AS max_ms, avg(end_time - start_time) AS mean_ms
FROM r WHERE status = 'FINISHED' AND end_time IS NOT NULL AND end_time >= start_time
GROUP BY experiment_id
