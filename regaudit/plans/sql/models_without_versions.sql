-- NO_VERSIONS placeholder rows.
WITH models AS (
  SELECT name, description FROM registered_models
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC) = 1)
SELECT name AS model_name, coalesce(description, '') AS model_description,
       CAST(0 AS BIGINT) AS version_number, 'NO_VERSIONS' AS version_status,
       CAST(NULL AS VARCHAR) AS extraction_error
FROM models
WHERE name NOT IN (SELECT name FROM model_versions)
  AND name NOT IN (SELECT key FROM fetch_errors WHERE entity = 'versions')
