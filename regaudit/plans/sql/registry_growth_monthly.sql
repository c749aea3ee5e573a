-- Versions per creation month and stage with subtotals and a grand total.
WITH names AS (SELECT DISTINCT name FROM registered_models),
v AS (SELECT strftime(make_timestamp(creation_timestamp * 1000), '%Y-%m') AS month, current_stage AS stage
      FROM model_versions WHERE name IN (SELECT name FROM names)
      QUALIFY row_number() OVER (PARTITION BY name, version ORDER BY fetched_at DESC) = 1)
SELECT 0 AS level, month, stage, CAST(count(*) AS BIGINT) AS versions FROM v GROUP BY month, stage
UNION ALL SELECT 1, month, NULL, CAST(count(*) AS BIGINT) FROM v GROUP BY month
UNION ALL SELECT 2, NULL, NULL, CAST(count(*) AS BIGINT) FROM v
