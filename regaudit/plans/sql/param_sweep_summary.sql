-- Per experiment and parameter: runs, distinct values, most common value.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
p AS (SELECT r.experiment_id, r.run_id, u.p.key AS key, u.p.value AS value, u.i
      FROM r, unnest(r.params) WITH ORDINALITY AS u(p, i)
      WHERE u.p.key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.run_id, u.p.key ORDER BY u.i DESC) = 1),
counts AS (SELECT experiment_id, key, value, count(*) AS n FROM p GROUP BY ALL),
mode AS (SELECT experiment_id, key, value FROM counts WHERE value IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY experiment_id, key ORDER BY n DESC, value ASC) = 1)
SELECT c.experiment_id, c.key, CAST(sum(c.n) AS BIGINT) AS run_count,
       CAST(count(c.value) AS BIGINT) AS distinct_values, any_value(m.value) AS most_common_value
FROM counts c LEFT JOIN mode m ON c.experiment_id = m.experiment_id AND c.key = m.key
GROUP BY c.experiment_id, c.key
