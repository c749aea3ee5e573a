-- Models in Production with no new version for 365 days before the last landing time.
WITH versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
as_of AS (SELECT epoch_ms(max(fetched_at)) AS t FROM model_versions),
per AS (SELECT name, max(creation_timestamp) AS last_created,
               count(*) FILTER (WHERE current_stage = 'Production') AS production_versions
        FROM versions WHERE name IN (SELECT name FROM registered_models) GROUP BY name)
SELECT name AS model_name, last_created, CAST(production_versions AS BIGINT) AS production_versions,
       CAST(floor(((SELECT t FROM as_of) - last_created) / 86400000) AS BIGINT) AS days_since
FROM per WHERE production_versions > 0 AND last_created < (SELECT t FROM as_of) - CAST(365 AS BIGINT) * 86400000
