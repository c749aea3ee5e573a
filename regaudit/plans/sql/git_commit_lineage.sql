-- Per repository and commit: runs, versions and sorted model names.
WITH r AS (SELECT run_id, list_filter(tags, lambda x: x.key = 'mlflow.source.git.repoURL')[-1].value AS repo_url,
                  list_filter(tags, lambda x: x.key = 'mlflow.source.git.commit')[-1].value AS git_commit FROM runs
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
g AS (SELECT * FROM r WHERE repo_url <> '' AND git_commit <> ''),
refs AS (SELECT DISTINCT run_id, name, version FROM model_versions WHERE run_id IS NOT NULL AND run_id <> ''),
v AS (SELECT DISTINCT g.repo_url, g.git_commit, refs.name, refs.version FROM g JOIN refs ON g.run_id = refs.run_id),
rc AS (SELECT repo_url, git_commit, count(*) AS run_count FROM g GROUP BY ALL),
vc AS (SELECT repo_url, git_commit, count(*) AS version_count, list_sort(list(DISTINCT name)) AS models FROM v GROUP BY ALL)
SELECT rc.repo_url, rc.git_commit, CAST(run_count AS BIGINT) AS run_count,
       CAST(coalesce(version_count, 0) AS BIGINT) AS version_count, coalesce(models, []::VARCHAR[]) AS models
FROM rc LEFT JOIN vc ON rc.repo_url = vc.repo_url AND rc.git_commit = vc.git_commit
