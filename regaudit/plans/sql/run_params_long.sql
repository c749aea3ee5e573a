-- Params in long form, later entry winning per key.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
p AS (SELECT run_id, u.p.key AS key, u.p.value AS value, u.i
      FROM r, unnest(r.params) WITH ORDINALITY AS u(p, i))
SELECT run_id, key, value FROM p WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY i DESC) = 1
