-- Run ids needed by versions, neither landed nor recorded as failed.
WITH refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> '')
SELECT run_id, CAST(count(*) AS BIGINT) AS version_count FROM refs
WHERE run_id NOT IN (SELECT run_id FROM runs)
  AND run_id NOT IN (SELECT key FROM fetch_errors WHERE entity = 'run')
GROUP BY run_id
