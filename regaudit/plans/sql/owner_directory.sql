-- Per listed model: users of its versions' resolved runs and their experiments' owners.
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
names AS (SELECT DISTINCT name FROM registered_models),
lv AS (SELECT v.* FROM versions v WHERE v.name IN (SELECT name FROM names)),
people AS (SELECT lv.name, r.user_id,
                  list_filter(e.tags, lambda x: x.key = 'mlflow.ownerEmail')[-1].value AS owner
           FROM lv JOIN resolved r ON lv.run_id = r.run_id
           LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
           WHERE lv.run_id <> ''),
u AS (SELECT name, list_sort(list(DISTINCT user_id)) AS run_users FROM people GROUP BY name),
o AS (SELECT name, list_sort(list(DISTINCT owner)) AS experiment_owners FROM people WHERE owner IS NOT NULL GROUP BY name),
c AS (SELECT name, count(*) AS version_count FROM lv GROUP BY name)
SELECT n.name AS model_name, coalesce(u.run_users, []::VARCHAR[]) AS run_users,
       coalesce(o.experiment_owners, []::VARCHAR[]) AS experiment_owners,
       CAST(coalesce(c.version_count, 0) AS BIGINT) AS version_count
FROM names n LEFT JOIN u ON n.name = u.name LEFT JOIN o ON n.name = o.name LEFT JOIN c ON n.name = c.name
