-- Inventory columns 1-12 for usable versions (tags compared as parsed JSON).
WITH models AS (
  SELECT name, description FROM registered_models
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC) = 1),
versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
failed AS (SELECT DISTINCT key AS name FROM fetch_errors WHERE entity = 'versions'),
listed AS (SELECT v.*, m.description AS model_description FROM versions v JOIN models m ON v.name = m.name
           WHERE v.name NOT IN (SELECT name FROM failed)),
first_bad AS (SELECT name, min(list_pos) AS bad_pos FROM listed WHERE n IS NULL GROUP BY name)
SELECT l.name AS model_name, coalesce(l.model_description, '') AS model_description,
       l.n AS version_number, l.status AS version_status,
       coalesce(l.description, '') AS version_description, coalesce(l.source, '') AS version_source,
       coalesce(l.run_id, '') AS version_run_id, coalesce(l.run_link, '') AS version_run_link,
       l.creation_timestamp AS version_creation_ts, l.last_updated_timestamp AS version_last_updated_ts,
       l.current_stage AS version_current_stage
FROM listed l LEFT JOIN first_bad b ON l.name = b.name
WHERE l.n IS NOT NULL AND (b.bad_pos IS NULL OR l.list_pos < b.bad_pos)
