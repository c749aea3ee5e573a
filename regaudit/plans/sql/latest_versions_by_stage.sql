-- Highest integer version per model and stage.
WITH names AS (SELECT DISTINCT name FROM registered_models),
versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1)
SELECT name AS model_name, current_stage AS stage, n AS latest_version, run_id
FROM versions
WHERE name IN (SELECT name FROM names) AND n IS NOT NULL AND current_stage IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, current_stage ORDER BY n DESC, list_pos ASC) = 1
