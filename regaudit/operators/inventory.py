"""The registry inventory: one 47-column row per usable model version plus
placeholder rows, and the extraction counters.

Plan shape: every run-level column (details, provenance, attribution,
payloads, experiment context, lineage, lookup error) is computed once per
distinct run id in :func:`run_facts`, from one deduplicated snapshot of the
runs and one parse of each artifact file. Its joins all key on ``run_id`` and
so share one hash partitioning. The versions then meet the run facts in a
single join. Versions without a run id skip that join and are unioned back,
so the many rows sharing the empty key never pile into one shuffle partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.entries import entries_map
from regaudit.functions.text import first_code_points, py_repr
from regaudit.operators.current import spread_missing
from regaudit.operators.lineage import (FEATURE_STORE_MARK, LINEAGE_COLUMNS,
                                        feature_tables_json, parsed_descriptors, parsed_specs,
                                        resolve_columns)
from regaudit.operators.runs import (TAG_DATASETS, attribution_columns, dataset_inputs_json,
                                     detail_columns, experiment_facts, payload_columns,
                                     provenance_columns)
from regaudit.operators.versions import INVALID_VERSION_PREFIX, version_columns
from regaudit.operators.views import RegistryViews
from regaudit.sources.schemas import INVENTORY, INVENTORY_NAMES

RUN_COLUMNS = [
    "mlflow_user", "mlflow_notebook_path", "job_id", "job_run_id", "cluster_id",
    "run_experiment_id", "run_artifact_uri", "run_name", "run_status", "run_user_id",
    "run_start_time", "run_end_time", "run_lifecycle_stage", "run_source_notebook_path",
    "run_source_type", "run_git_commit", "run_git_branch", "run_git_repo_url",
    "run_params_json", "run_metrics_json", "run_tags_json",
]


def missing_run_message(run_id) -> F.Column:
    """Error text for a run id that is neither landed nor recorded as failed."""
    return F.concat(F.lit("run not found: "), run_id)


def run_facts(run_ids: DataFrame, views: RegistryViews) -> DataFrame:
    """All run-level inventory columns for each given ``run_id``.

    A run resolves when it is landed and has no recorded lookup failure. Run,
    experiment, history, dataset and tag-derived columns need a resolved run;
    descriptor-derived lineage applies to the run id either way, and the
    feature spec is used only when the resolved loader goes through the
    feature store. Only the given runs' artifact files are parsed.
    ``extraction_error`` holds a failure's first 200 characters.
    """
    cur = views.latest_runs_of(run_ids).withColumn("tag_map", entries_map("tags"))
    run_cols = cur.select(
        "run_id", "experiment_id", *detail_columns(),
        *provenance_columns(F.col("tag_map")), *attribution_columns(F.col("tag_map")),
        *payload_columns(views.include_run_params, views.include_run_metrics),
        "_h",
        F.nullif(F.col("tag_map").getItem(TAG_DATASETS), F.lit("")).alias("_datasets_tag"),
        dataset_inputs_json().alias("_dataset_inputs"),
        F.lit(True).alias("_landed"))
    failures = views.run_failures.withColumnRenamed("message", "_failure")
    joined = (run_ids.join(run_cols, "run_id", "left")
              .join(failures, "run_id", "left")
              .join(parsed_descriptors(views.artifacts, run_ids), "run_id", "left")
              .join(parsed_specs(views.artifacts, run_ids), "run_id", "left"))
    resolved = F.col("_landed").isNotNull() & F.col("_failure").isNull()
    parsed = joined.withColumn("_resolved", resolved).withColumn(
        "_h", F.when(F.col("_resolved"), F.col("_h")))
    flavors, loader = resolve_columns(F.col("_h.flavors"), F.col("_h.loader"), F.col("d"))
    d_ok = F.col("d").isNotNull() & F.col("d.readable")
    error = (F.when(F.col("_failure").isNotNull(), first_code_points(F.col("_failure")))
             .when(F.col("_landed").isNull(),
                   first_code_points(missing_run_message(F.col("run_id")))))
    lineage = parsed.select(
        "run_id", "s",
        *[F.when(F.col("_resolved"), F.col(c)).alias(c) for c in RUN_COLUMNS],
        F.when(F.col("_resolved"), F.col("experiment_id")).alias("_exp_key"),
        F.when(d_ok, F.col("d.signature_inputs")).alias("model_signature_inputs"),
        F.when(d_ok, F.col("d.signature_outputs")).alias("model_signature_outputs"),
        flavors, loader,
        F.when(F.col("_resolved"), F.col("_dataset_inputs")).alias("dataset_inputs_json"),
        F.when(F.col("_resolved"), F.col("_datasets_tag")).alias("datasets_tag_json"),
        error.alias("extraction_error"))
    gate = F.coalesce(F.col("loader_module").contains(FEATURE_STORE_MARK), F.lit(False))
    with_tables = lineage.withColumn(
        "feature_tables_json", F.when(gate, feature_tables_json(F.col("s")))).drop("s")
    exp = experiment_facts(views.experiments).withColumnRenamed("experiment_id", "_exp_key")
    return with_tables.join(exp, "_exp_key", "left").drop("_exp_key")


def version_rows(views: RegistryViews, workspace_host: str | None = "") -> DataFrame:
    """Inventory columns 1-46 for every usable model version."""
    v = version_columns(views.usable_versions)
    has_run = F.col("version_run_id") != ""
    with_run = v.where(has_run)
    ids = with_run.select(F.col("version_run_id").alias("run_id")).distinct()
    facts = run_facts(ids, views).withColumnRenamed("run_id", "version_run_id")
    rows = with_run.join(facts, "version_run_id", "left") \
        .unionByName(v.where(~has_run), allowMissingColumns=True)
    return rows.withColumn("workspace_host", F.lit(workspace_host).cast("string")) \
        .select(*[c for c in INVENTORY_NAMES if c != "extracted_at"])


def _placeholder(df: DataFrame, number: int, status: str, error) -> DataFrame:
    return df.select(
        F.col("name").alias("model_name"),
        F.coalesce("description", F.lit("")).alias("model_description"),
        F.lit(number).cast("bigint").alias("version_number"),
        F.lit(status).alias("version_status"),
        error.cast("string").alias("extraction_error"))


def no_version_rows(views: RegistryViews) -> DataFrame:
    """NO_VERSIONS rows for listed models with an empty, successful listing."""
    names = views.versions.select("name").distinct()
    empty = views.listed_models.join(names, "name", "left_anti") \
        .join(views.listing_failures.select("name"), "name", "left_anti")
    return _placeholder(empty, 0, "NO_VERSIONS", F.lit(None))


def error_rows(views: RegistryViews) -> DataFrame:
    """ERROR rows: failed listing (latest message) or the int() error of the
    model's first invalid version text."""
    listing = views.listed_models.join(views.listing_failures, "name")
    invalid = (views.listed_models.join(views.listing_failures.select("name"), "name",
                                        "left_anti")
               .join(views.first_invalid, "name")
               .withColumn("message", F.concat(F.lit(INVALID_VERSION_PREFIX),
                                               py_repr("first_invalid_version"))))
    both = listing.select("name", "description", "message") \
        .unionByName(invalid.select("name", "description", "message"))
    return _placeholder(both, -1, "ERROR", first_code_points(F.col("message")))


def placeholder_rows(views: RegistryViews) -> DataFrame:
    """NO_VERSIONS and ERROR rows; columns 5-44 stay NULL."""
    return no_version_rows(views).unionByName(error_rows(views))


def extraction_time() -> str:
    """One extraction time: local wall-clock ISO text without a zone."""
    return datetime.now().isoformat()


def inventory_from_views(views: RegistryViews, workspace_host: str | None = "",
                         extracted_at: str | None = None) -> DataFrame:
    """The full 47-column inventory, stamped with host and extraction time."""
    stamp = extracted_at or extraction_time()
    holders = placeholder_rows(views) \
        .withColumn("workspace_host", F.lit(workspace_host).cast("string"))
    both = version_rows(views, workspace_host).unionByName(holders, allowMissingColumns=True) \
        .withColumn("extracted_at", F.lit(stamp))
    return both.select(*[F.col(f.name).cast(f.dataType) for f in INVENTORY.fields])


def registry_inventory(models: DataFrame, versions: DataFrame, runs: DataFrame,
                       experiments: DataFrame, artifacts: DataFrame, fetch_errors: DataFrame,
                       workspace_host: str | None = "", extracted_at: str | None = None,
                       include_run_params: bool = True,
                       include_run_metrics: bool = True) -> DataFrame:
    """The full 47-column inventory over the six landed tables."""
    views = RegistryViews(models, versions, runs, experiments, artifacts, fetch_errors,
                          include_run_params, include_run_metrics, materialize=True)
    return inventory_from_views(views, workspace_host, extracted_at)


def version_metadata(models: DataFrame, versions: DataFrame, runs: DataFrame,
                     experiments: DataFrame, artifacts: DataFrame, fetch_errors: DataFrame,
                     workspace_host: str | None = "", include_run_params: bool = True,
                     include_run_metrics: bool = True) -> DataFrame:
    """Inventory columns 1-46 for every usable model version."""
    views = RegistryViews(models, versions, runs, experiments, artifacts, fetch_errors,
                          include_run_params, include_run_metrics, materialize=True)
    return version_rows(views, workspace_host)


def lineage_of(run_ids: DataFrame, views: RegistryViews) -> DataFrame:
    """The seven lineage columns for the given run ids."""
    return run_facts(run_ids, views).select("run_id", *LINEAGE_COLUMNS)


def inventory_of_models(names: DataFrame, models: DataFrame, versions: DataFrame,
                        runs: DataFrame, experiments: DataFrame, artifacts: DataFrame,
                        fetch_errors: DataFrame, **options) -> DataFrame:
    """The inventory rows of the models in ``names`` (column ``name``, exact text) only.

    Runs and files are read for these models' versions alone; ``options`` are those of
    :func:`registry_inventory`.
    """
    listing = F.col("entity") == "versions"
    errors = fetch_errors.where(~listing).unionByName(
        fetch_errors.where(listing).join(names.select(F.col("name").alias("key")), "key",
                                         "left_semi"))
    return registry_inventory(models.join(names, "name", "left_semi"),
                              versions.join(names, "name", "left_semi"),
                              runs, experiments, artifacts, errors, **options)


def extraction_stats(models: DataFrame, versions: DataFrame, runs: DataFrame,
                     fetch_errors: DataFrame) -> DataFrame:
    """The extraction counters: models, inventory rows and rows with an error."""
    views = RegistryViews(models, versions, runs, None, None, fetch_errors)
    names = models.select("name").distinct() \
        .select(F.lit(True).alias("is_model"), F.lit(False).alias("err"))
    usable = views.usable_versions.select(
        spread_missing("run_id", "name", "version").alias("run_id"),
        (F.coalesce("run_id", F.lit("")) != "").alias("_has_run"))
    landed = views.landed_run_ids.withColumn("_landed", F.lit(True))
    vrows = (usable.join(landed, "run_id", "left").join(views.run_failures, "run_id", "left")
             .select((F.col("_has_run")
                      & ((F.col("message").isNotNull() & (F.col("message") != ""))
                         | (F.col("message").isNull() & F.col("_landed").isNull())))
                     .alias("err")))
    holders = placeholder_rows(views).select(
        F.coalesce(F.col("extraction_error") != "", F.lit(False)).alias("err"))
    rows = vrows.unionByName(holders).withColumn("is_model", F.lit(False))
    return names.unionByName(rows).agg(
        F.count_if("is_model").cast("bigint").alias("total_models"),
        F.count_if(~F.col("is_model")).cast("bigint").alias("total_rows"),
        F.count_if(F.col("err")).cast("bigint").alias("errors"))
