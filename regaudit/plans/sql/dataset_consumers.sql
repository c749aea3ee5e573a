-- Per logged dataset: runs, versions and models trained on it.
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
links AS (SELECT DISTINCT r.run_id, d.name AS dataset_name, d.digest
          FROM cur_runs r, unnest(r.dataset_inputs) AS t(d)),
rc AS (SELECT dataset_name, digest, count(*) AS run_count FROM links GROUP BY ALL),
vl AS (SELECT DISTINCT l.dataset_name, l.digest, u.name, u.n FROM usable u JOIN links l ON u.run_id = l.run_id
       WHERE u.run_id NOT IN (SELECT run_id FROM failed_runs)),
vc AS (SELECT dataset_name, digest, count(*) AS version_count, count(DISTINCT name) AS model_count FROM vl GROUP BY ALL)
SELECT rc.dataset_name, rc.digest, CAST(rc.run_count AS BIGINT) AS run_count,
       CAST(coalesce(vc.version_count, 0) AS BIGINT) AS version_count, CAST(coalesce(vc.model_count, 0) AS BIGINT) AS model_count
FROM rc LEFT JOIN vc ON rc.dataset_name IS NOT DISTINCT FROM vc.dataset_name AND rc.digest IS NOT DISTINCT FROM vc.digest
