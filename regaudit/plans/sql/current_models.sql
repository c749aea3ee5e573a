-- One current row per registered model name with its tag map and listing count.
WITH counts AS (SELECT name, count(*) AS listed_rows FROM registered_models GROUP BY name),
latest AS (
  SELECT * FROM registered_models
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC) = 1)
SELECT l.name, l.description, l.creation_timestamp, l.last_updated_timestamp,
       (SELECT coalesce(map(list(k ORDER BY p), list(v ORDER BY p)), map())
          FROM (SELECT t.key AS k, t.value AS v, i AS p
                  FROM unnest(l.tags) WITH ORDINALITY AS u(t, i)
                  WHERE t.key IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY t.key ORDER BY i DESC) = 1)) AS tags,
       c.listed_rows
FROM latest l JOIN counts c USING (name)
