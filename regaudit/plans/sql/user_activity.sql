-- Per user: runs, finished runs, and versions and models trained by them.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> ''),
v AS (SELECT DISTINCT r.user_id, refs.name, refs.version FROM r JOIN refs ON r.run_id = refs.run_id),
rc AS (SELECT user_id, count(*) AS run_count, count(*) FILTER (WHERE status = 'FINISHED') AS finished_count
       FROM r GROUP BY user_id),
vc AS (SELECT user_id, count(*) AS version_count, count(DISTINCT name) AS model_count FROM v GROUP BY user_id)
SELECT rc.user_id, CAST(run_count AS BIGINT) AS run_count, CAST(finished_count AS BIGINT) AS finished_count,
       CAST(coalesce(version_count, 0) AS BIGINT) AS version_count, CAST(coalesce(model_count, 0) AS BIGINT) AS model_count
FROM rc LEFT JOIN vc ON rc.user_id = vc.user_id
