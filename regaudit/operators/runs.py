"""Run-level columns of the inventory: details, provenance, attribution,
payloads, experiment context and logged datasets.

All of them read one run's latest snapshot; they are computed once per run and
joined to the versions that use the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.entries import entries_map, entry_value
from regaudit.functions.jsontext import KEEP_NULLS, map_json, numeric_map_json
from regaudit.operators.current import (AUTOML_TABLE_TAG, AUTOML_TARGET_TAG, OWNER_TAG,
                                        latest_runs)

# Run tags read by the inventory (tag keys as the tracking server writes them).
TAG_USER = "mlflow.user"
TAG_NOTEBOOK_PATH = "mlflow.databricks.notebookPath"
TAG_JOB_ID = "mlflow.databricks.jobID"
TAG_JOB_RUN_ID = "mlflow.databricks.jobRunID"
TAG_CLUSTER_ID = "mlflow.databricks.cluster.id"
TAG_SOURCE_NAME = "mlflow.source.name"
TAG_SOURCE_TYPE = "mlflow.source.type"
TAG_GIT_COMMIT = "mlflow.source.git.commit"
TAG_GIT_BRANCH = "mlflow.source.git.branch"
TAG_GIT_REPO_URL = "mlflow.source.git.repoURL"
TAG_DATASETS = "mlflow.datasets"
TAG_MODEL_HISTORY = "mlflow.log-model.history"
TAG_PARENT_RUN = "mlflow.parentRunId"


def with_tag_map(runs: DataFrame, source: str = "tags", target: str = "tag_map") -> DataFrame:
    """Adds the run's tag list as a map (later entry wins)."""
    return runs.withColumn(target, entries_map(source))


def _tag_or(m, key: str, default: str):
    return F.when(F.map_contains_key(m, F.lit(key)), m.getItem(key)).otherwise(F.lit(default))


def provenance_columns(m) -> list:
    """Inventory columns 37-41 from a run's tag map; fallback by key presence."""
    return [
        F.when(F.map_contains_key(m, F.lit(TAG_SOURCE_NAME)), m.getItem(TAG_SOURCE_NAME))
        .when(F.map_contains_key(m, F.lit(TAG_NOTEBOOK_PATH)), m.getItem(TAG_NOTEBOOK_PATH))
        .otherwise(F.lit("")).alias("run_source_notebook_path"),
        _tag_or(m, TAG_SOURCE_TYPE, "").alias("run_source_type"),
        _tag_or(m, TAG_GIT_COMMIT, "").alias("run_git_commit"),
        _tag_or(m, TAG_GIT_BRANCH, "").alias("run_git_branch"),
        _tag_or(m, TAG_GIT_REPO_URL, "").alias("run_git_repo_url"),
    ]


def attribution_columns(m) -> list:
    """Inventory columns 13, 14 and 16-18 from a run's tag map, no defaults."""
    return [
        m.getItem(TAG_USER).alias("mlflow_user"),
        m.getItem(TAG_NOTEBOOK_PATH).alias("mlflow_notebook_path"),
        m.getItem(TAG_JOB_ID).alias("job_id"),
        m.getItem(TAG_JOB_RUN_ID).alias("job_run_id"),
        m.getItem(TAG_CLUSTER_ID).alias("cluster_id"),
    ]


def payload_columns(include_params: bool = True, include_metrics: bool = True) -> list:
    """Inventory columns 42-44: params, metrics and tags as JSON objects.

    The switches are plan-time constants, so a switched-off payload is never
    computed and its list is pruned from the scan.
    """
    none = F.lit(None).cast("string")
    return [
        (map_json(entries_map("params")) if include_params else none).alias("run_params_json"),
        (numeric_map_json(entries_map("metrics")) if include_metrics else none)
        .alias("run_metrics_json"),
        map_json(F.col("tag_map")).alias("run_tags_json"),
    ]


def detail_columns() -> list:
    """Inventory columns 28 and 30-36: the run's info fields."""
    return [
        F.col("experiment_id").alias("run_experiment_id"),
        F.col("artifact_uri").alias("run_artifact_uri"),
        "run_name",
        F.col("status").alias("run_status"),
        F.col("user_id").alias("run_user_id"),
        F.col("start_time").alias("run_start_time"),
        F.col("end_time").alias("run_end_time"),
        F.col("lifecycle_stage").alias("run_lifecycle_stage"),
    ]


def dataset_inputs_json(col="dataset_inputs"):
    """Logged dataset inputs as a JSON array of five-field objects, nulls
    kept; NULL for a NULL or empty list."""
    a = F.col(col) if isinstance(col, str) else col
    objs = F.transform(a, lambda d: F.struct(
        d["name"].alias("name"), d["digest"].alias("digest"),
        d["source_type"].alias("source_type"), d["source"].alias("source"),
        d["schema"].alias("schema")))
    return F.when(F.size(a) > 0, F.to_json(objs, KEEP_NULLS))


def datasets_tag_json(m):
    """The raw ``mlflow.datasets`` tag, NULL when absent or ''."""
    return F.nullif(m.getItem(TAG_DATASETS), F.lit(""))


def run_provenance(runs: DataFrame) -> DataFrame:
    """Per run: source path with fallback, source type and git fields."""
    r = with_tag_map(latest_runs(runs, ["tags"]))
    return r.select("run_id", *provenance_columns(F.col("tag_map")))


def run_attribution(runs: DataFrame) -> DataFrame:
    """Per run: user, notebook, job, job run and cluster tags."""
    r = with_tag_map(latest_runs(runs, ["tags"]))
    return r.select("run_id", *attribution_columns(F.col("tag_map")))


def run_payloads(runs: DataFrame, include_run_params: bool = True,
                 include_run_metrics: bool = True) -> DataFrame:
    """Per run: params, metrics and tags as JSON objects."""
    cols = ["tags"] + (["params"] if include_run_params else []) \
        + (["metrics"] if include_run_metrics else [])
    r = with_tag_map(latest_runs(runs, cols))
    return r.select("run_id", *payload_columns(include_run_params, include_run_metrics))


def run_datasets_tag(runs: DataFrame) -> DataFrame:
    """Per run: the raw datasets tag, NULL when absent or empty."""
    r = latest_runs(runs, ["tags"])
    return r.select("run_id", F.nullif(entry_value("tags", TAG_DATASETS), F.lit(""))
                    .alias("datasets_tag_json"))


def run_dataset_inputs(runs: DataFrame) -> DataFrame:
    """Per run: logged dataset inputs as JSON."""
    r = latest_runs(runs, ["dataset_inputs"])
    return r.select("run_id", dataset_inputs_json().alias("dataset_inputs_json"))


def experiment_facts(experiments: DataFrame) -> DataFrame:
    """Per experiment: name and owner and AutoML tags (NULL tags count as empty)."""
    return experiments.select(
        "experiment_id",
        F.col("name").alias("run_experiment_name"),
        entry_value("tags", OWNER_TAG).alias("experiment_owner_email"),
        entry_value("tags", AUTOML_TABLE_TAG).alias("automl_training_table"),
        entry_value("tags", AUTOML_TARGET_TAG).alias("automl_target_col"))


def experiment_context(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run: experiment id, name, owner and AutoML tags; a missing
    experiment leaves them NULL and the run still appears."""
    r = latest_runs(runs, ["experiment_id"])
    return r.join(experiment_facts(experiments), "experiment_id", "left").select(
        "run_id", F.col("experiment_id").alias("run_experiment_id"), "run_experiment_name",
        "experiment_owner_email", "automl_training_table", "automl_target_col")


def run_details(runs: DataFrame) -> DataFrame:
    """Per run: experiment id, artifact URI, name, status, user, start and end
    time and lifecycle stage of its latest snapshot."""
    r = latest_runs(runs, ["experiment_id", "artifact_uri", "run_name", "status", "user_id",
                           "start_time", "end_time", "lifecycle_stage"])
    return r.select("run_id", *detail_columns())
