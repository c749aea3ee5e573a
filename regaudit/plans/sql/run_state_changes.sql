-- Runs landed more than once with first and last landed status.
WITH s AS (SELECT DISTINCT run_id, fetched_at, status FROM runs),
g AS (SELECT run_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
             count(*) AS snapshots FROM s GROUP BY run_id HAVING count(*) >= 2)
SELECT g.run_id, g.first_fetched_at, g.last_fetched_at, f.status AS first_status, l.status AS last_status,
       CAST(g.snapshots AS BIGINT) AS snapshots, f.status IS DISTINCT FROM l.status AS status_changed
FROM g JOIN s f ON f.run_id = g.run_id AND f.fetched_at = g.first_fetched_at
       JOIN s l ON l.run_id = g.run_id AND l.fetched_at = g.last_fetched_at
