-- Every listed version of every listed model.
WITH models AS (
  SELECT name, description FROM registered_models
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC) = 1),
versions AS (
  SELECT * FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1)
SELECT v.name AS model_name, m.description AS model_description, v.version, v.list_pos,
       v.status, v.current_stage, v.run_id
FROM versions v JOIN models m ON v.name = m.name
