"""Declared schemas of the landed registry tables and of the inventory output."""

from __future__ import annotations

from pyspark.sql import types as T

KEY_VALUE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
KEY_VALUE_LIST = T.ArrayType(KEY_VALUE)

METRIC = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("step", T.LongType()),
])

DATASET_INPUT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema", T.StringType()),
])


def _fields(*specs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in specs])


S, L, TS = T.StringType(), T.LongType(), T.TimestampType()

REGISTERED_MODELS = _fields(
    ("name", S), ("description", S), ("creation_timestamp", L),
    ("last_updated_timestamp", L), ("tags", KEY_VALUE_LIST), ("fetched_at", TS))

MODEL_VERSIONS = _fields(
    ("name", S), ("version", S), ("list_pos", L), ("status", S), ("description", S),
    ("source", S), ("run_id", S), ("run_link", S), ("creation_timestamp", L),
    ("last_updated_timestamp", L), ("current_stage", S), ("tags", KEY_VALUE_LIST),
    ("aliases", T.ArrayType(S)), ("fetched_at", TS))

RUNS = _fields(
    ("run_id", S), ("experiment_id", S), ("artifact_uri", S), ("run_name", S),
    ("status", S), ("user_id", S), ("start_time", L), ("end_time", L),
    ("lifecycle_stage", S), ("tags", KEY_VALUE_LIST), ("params", KEY_VALUE_LIST),
    ("metrics", T.ArrayType(METRIC)), ("dataset_inputs", T.ArrayType(DATASET_INPUT)),
    ("fetched_at", TS))

EXPERIMENTS = _fields(
    ("experiment_id", S), ("name", S), ("artifact_location", S), ("lifecycle_stage", S),
    ("creation_time", L), ("last_update_time", L), ("tags", KEY_VALUE_LIST),
    ("fetched_at", TS))

ARTIFACTS = _fields(
    ("run_id", S), ("path", S), ("content", T.BinaryType()), ("fetched_at", TS))

FETCH_ERRORS = _fields(
    ("entity", S), ("key", S), ("message", S), ("fetched_at", TS))

LISTING_PAGES = _fields(
    ("listing_id", S), ("page", L), ("model_name", S), ("body", S), ("fetched_at", TS))

LANDED = {
    "registered_models": REGISTERED_MODELS,
    "model_versions": MODEL_VERSIONS,
    "runs": RUNS,
    "experiments": EXPERIMENTS,
    "artifacts": ARTIFACTS,
    "fetch_errors": FETCH_ERRORS,
}

# The inventory: one row per model version plus placeholder rows, in this
# column order. JSON-valued columns are strings.
INVENTORY_COLUMNS = [
    ("model_name", S), ("model_description", S), ("version_number", L),
    ("version_status", S), ("version_description", S), ("version_source", S),
    ("version_run_id", S), ("version_run_link", S), ("version_creation_ts", L),
    ("version_last_updated_ts", L), ("version_current_stage", S), ("version_tags", S),
    ("mlflow_user", S), ("mlflow_notebook_path", S), ("experiment_owner_email", S),
    ("job_id", S), ("job_run_id", S), ("cluster_id", S), ("automl_training_table", S),
    ("automl_target_col", S), ("model_signature_inputs", S), ("model_signature_outputs", S),
    ("model_flavors", S), ("feature_tables_json", S), ("dataset_inputs_json", S),
    ("datasets_tag_json", S), ("loader_module", S), ("run_experiment_id", S),
    ("run_experiment_name", S), ("run_artifact_uri", S), ("run_name", S),
    ("run_status", S), ("run_user_id", S), ("run_start_time", L), ("run_end_time", L),
    ("run_lifecycle_stage", S), ("run_source_notebook_path", S), ("run_source_type", S),
    ("run_git_commit", S), ("run_git_branch", S), ("run_git_repo_url", S),
    ("run_params_json", S), ("run_metrics_json", S), ("run_tags_json", S),
    ("workspace_host", S), ("extraction_error", S), ("extracted_at", S),
]
INVENTORY = _fields(*INVENTORY_COLUMNS)
INVENTORY_NAMES = [name for name, _ in INVENTORY_COLUMNS]
