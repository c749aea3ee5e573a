-- Versions per stage for each listed model.
WITH versions AS (
  SELECT name, current_stage FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
names AS (SELECT DISTINCT name FROM registered_models)
SELECT n.name AS model_name,
       CAST(count(*) FILTER (WHERE current_stage = 'None') AS BIGINT) AS none_count,
       CAST(count(*) FILTER (WHERE current_stage = 'Staging') AS BIGINT) AS staging_count,
       CAST(count(*) FILTER (WHERE current_stage = 'Production') AS BIGINT) AS production_count,
       CAST(count(*) FILTER (WHERE current_stage = 'Archived') AS BIGINT) AS archived_count,
       CAST(count(v.name) FILTER (WHERE current_stage IS NULL OR current_stage NOT IN ('None','Staging','Production','Archived')) AS BIGINT) AS other_count,
       CAST(count(v.name) AS BIGINT) AS total_count
FROM names n LEFT JOIN versions v ON n.name = v.name
GROUP BY n.name
