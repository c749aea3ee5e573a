-- Runs started per UTC day and status, plus a daily total row.
WITH r AS (SELECT CAST(make_timestamp(start_time * 1000) AS DATE) AS day, status FROM runs
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1)
SELECT day, status, CAST(count(*) AS BIGINT) AS runs FROM r GROUP BY day, status
UNION ALL SELECT day, NULL, CAST(count(*) AS BIGINT) FROM r GROUP BY day
