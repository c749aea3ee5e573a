-- Latest metrics in long form, later entry winning per key.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
m AS (SELECT run_id, u.m.key AS key, u.m.value AS value, u.m.step AS step, u.m.timestamp AS timestamp, u.i
      FROM r, unnest(r.metrics) WITH ORDINALITY AS u(m, i))
SELECT run_id, key, value, step, timestamp FROM m WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY i DESC) = 1
