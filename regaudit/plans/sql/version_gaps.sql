-- Missing version numbers between 1 and each model's highest.
WITH names AS (SELECT DISTINCT name FROM registered_models),
versions AS (
  SELECT *, CASE WHEN regexp_full_match(version, '[\s\x0b]*[+-]?[0-9]+(_[0-9]+)*[\s\x0b]*')
                 THEN TRY_CAST(regexp_replace(version, '[\s\x0b_]', '', 'g') AS BIGINT) END AS n
  FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1),
per AS (SELECT name, max(n) AS max_version, count(DISTINCT n) FILTER (WHERE n >= 1) AS present_count,
               count(*) FILTER (WHERE n IS NULL) AS invalid_count
        FROM versions WHERE name IN (SELECT name FROM names) GROUP BY name)
SELECT name AS model_name, max_version, CAST(present_count AS BIGINT) AS present_count,
       CAST(max_version - present_count AS BIGINT) AS missing_count, CAST(invalid_count AS BIGINT) AS invalid_count
FROM per WHERE max_version >= 1
