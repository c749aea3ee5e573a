-- Training source columns per run, fallback by tag presence.
WITH r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1),
t AS (SELECT run_id,
        len(list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.name')) > 0 AS has_name,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.name')[-1].value AS name_v,
        len(list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.databricks.notebookPath')) > 0 AS has_nb,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.databricks.notebookPath')[-1].value AS nb_v,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.type') AS st,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.git.commit') AS gc,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.git.branch') AS gb,
        list_filter(coalesce(tags, []), lambda x: x.key = 'mlflow.source.git.repoURL') AS gr
      FROM r)
SELECT run_id,
  CASE WHEN has_name THEN name_v WHEN has_nb THEN nb_v ELSE '' END AS run_source_notebook_path,
  CASE WHEN len(st) > 0 THEN st[-1].value ELSE '' END AS run_source_type,
  CASE WHEN len(gc) > 0 THEN gc[-1].value ELSE '' END AS run_git_commit,
  CASE WHEN len(gb) > 0 THEN gb[-1].value ELSE '' END AS run_git_branch,
  CASE WHEN len(gr) > 0 THEN gr[-1].value ELSE '' END AS run_git_repo_url
FROM t
