-- Recorded lookup failures by entity and error code.
WITH e AS (SELECT DISTINCT * FROM fetch_errors)
SELECT entity, trim(split_part(message, ':', 1), E' \t\n\r\x0b\x0c') AS code, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys, max(fetched_at) AS latest_fetched_at
FROM e GROUP BY ALL
