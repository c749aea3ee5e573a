-- Models listed, inventory rows (placeholders included) and rows with an error.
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
failed_listing AS (SELECT key AS name, message FROM fetch_errors WHERE entity = 'versions'
                   QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1),
names AS (SELECT DISTINCT name FROM registered_models),
rows_v AS (SELECT (u.run_id IS NOT NULL AND u.run_id <> '' AND
                   ((f.run_id IS NOT NULL AND f.message <> '') OR
                    (f.run_id IS NULL AND u.run_id NOT IN (SELECT run_id FROM runs)))) AS err
           FROM usable u LEFT JOIN failed_runs f ON u.run_id = f.run_id),
rows_listing AS (SELECT (fl.message <> '') AS err FROM names n JOIN failed_listing fl ON n.name = fl.name),
rows_empty AS (SELECT false AS err FROM names n
               WHERE n.name NOT IN (SELECT name FROM model_versions) AND n.name NOT IN (SELECT name FROM failed_listing)),
rows_invalid AS (SELECT true AS err FROM names n JOIN (SELECT DISTINCT name FROM listed WHERE n IS NULL) b ON n.name = b.name),
all_rows AS (SELECT * FROM rows_v UNION ALL SELECT * FROM rows_listing UNION ALL SELECT * FROM rows_empty
             UNION ALL SELECT * FROM rows_invalid)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM names) AS total_models,
       CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE err) AS BIGINT) AS errors
FROM all_rows
