"""Lineage, ownership and quality reports that join versions to their runs,
experiments and parsed artifacts.

Versions reach run facts through one join on ``run_id``; reverse-lineage
counts (per dataset, feature table, flavor, loader) are two-level
aggregations over distinct links, so a hot dataset or flavor is combined
map-side instead of collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.entries import entry_value
from regaudit.functions.text import strip_space
from regaudit.operators.current import OWNER_TAG, latest_runs, spread_missing
from regaudit.operators.lineage import (FEATURE_STORE_MARK, feature_tables_json,
                                        lineage_inputs, model_descriptors, parsed_specs,
                                        referenced_run_ids, resolve_columns,
                                        resolve_flavors_loader)
from regaudit.operators.ordered import median_by_group, previous_in_group
from regaudit.operators.run_reports import metric_value
from regaudit.operators.runs import TAG_DATASETS, TAG_GIT_COMMIT, experiment_facts
from regaudit.operators.versions import failed_runs, listed_versions, usable_versions

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def nonempty(c) -> F.Column:
    """Neither NULL nor the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


def resolved_runs(runs: DataFrame, fetch_errors: DataFrame,
                  columns: list[str]) -> DataFrame:
    """Latest snapshot of landed runs without a recorded lookup failure."""
    failed = failed_runs(fetch_errors).select("run_id")
    return latest_runs(runs, columns).join(failed, "run_id", "left_anti")


def versions_with_runs(models: DataFrame, versions: DataFrame, runs: DataFrame,
                       fetch_errors: DataFrame, run_columns: list[str]) -> DataFrame:
    """Usable versions joined to their resolved run (inner join)."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(nonempty("run_id")).select("name", "version_number", "run_id")
    return v.join(resolved_runs(runs, fetch_errors, run_columns), "run_id")


def flavor_mix(models, versions, runs, artifacts, fetch_errors) -> DataFrame:
    """Versions and models per resolved model flavor."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(nonempty("run_id")).select("name", "version_number", "run_id")
    res = resolve_flavors_loader(versions, runs, artifacts, fetch_errors)
    links = v.join(res, "run_id").select(
        "name", "version_number",
        F.explode(F.array_distinct(F.from_json("model_flavors", "array<string>")))
        .alias("flavor")).distinct()
    return links.groupBy("flavor").agg(
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.count_distinct("name").cast("bigint").alias("model_count"))


def loader_module_usage(models, versions, runs, artifacts, fetch_errors) -> DataFrame:
    """Versions and models per resolved loader module."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(nonempty("run_id")).select("name", "version_number", "run_id")
    res = resolve_flavors_loader(versions, runs, artifacts, fetch_errors)
    return v.join(res, "run_id", "left").groupBy("loader_module").agg(
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.count_distinct("name").cast("bigint").alias("model_count")) \
        .withColumn("feature_store", F.coalesce(
            F.col("loader_module").contains(FEATURE_STORE_MARK), F.lit(False)))


def signature_coverage(models, versions, artifacts, fetch_errors) -> DataFrame:
    """Per model, the share of usable versions whose descriptor declares inputs."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .select("name", spread_missing("run_id", "name", "version_number").alias("run_id"))
    signed = model_descriptors(artifacts).where(F.col("signature_inputs").isNotNull()) \
        .select("run_id", F.lit(True).alias("_signed"))
    per = v.join(signed, "run_id", "left").groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.count_if(F.col("_signed").isNotNull()).cast("bigint").alias("signed_count"))
    return per.select(F.col("name").alias("model_name"), "version_count", "signed_count",
                      (F.col("signed_count") / F.col("version_count")).cast("double")
                      .alias("signed_share"))


def run_feature_tables(run_ids, runs, artifacts, fetch_errors) -> DataFrame:
    """Per given run whose loader goes through the feature store: declared
    table names and the feature-tables JSON (rows with a NULL JSON dropped).

    Results are per run, so callers pass a cheap superset of the runs they
    need (the run ids named by the listing) and filter by joining."""
    x = lineage_inputs(runs, artifacts, fetch_errors, run_ids)
    res = x.select("run_id", *resolve_columns(F.col("history_flavors"),
                                              F.col("history_loader"), F.col("d"))) \
        .where(F.coalesce(F.col("loader_module").contains(FEATURE_STORE_MARK), F.lit(False)))
    return res.join(parsed_specs(artifacts, run_ids), "run_id").select(
        "run_id", F.col("s.tables").alias("tables"),
        feature_tables_json(F.col("s")).alias("feature_tables_json")) \
        .where(F.col("feature_tables_json").isNotNull())


def feature_table_consumers(models, versions, runs, artifacts, fetch_errors) -> DataFrame:
    """Per feature table: consuming models and versions."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(nonempty("run_id")).select("name", "version_number", "run_id")
    ft = run_feature_tables(referenced_run_ids(versions), runs, artifacts, fetch_errors)
    links = v.join(ft, "run_id").select(
        "name", "version_number", F.explode(F.array_distinct("tables")).alias("table_name")) \
        .distinct()
    counts = links.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.count_distinct("name").cast("bigint").alias("model_count"))
    names = links.select("table_name", "name").distinct().groupBy("table_name") \
        .agg(F.array_sort(F.collect_list("name")).alias("models"))
    return counts.join(names, "table_name").select("table_name", "model_count",
                                                  "version_count", "models")


def _dataset_links(runs: DataFrame) -> DataFrame:
    r = latest_runs(runs, ["dataset_inputs"])
    return r.select("run_id", F.explode("dataset_inputs").alias("d")).select(
        "run_id", F.col("d.name").alias("dataset_name"), F.col("d.digest").alias("digest"))


def dataset_consumers(models, versions, runs, fetch_errors) -> DataFrame:
    """Per logged dataset (name, digest): runs, versions and models trained on it."""
    links = _dataset_links(runs).distinct()
    run_counts = links.groupBy("dataset_name", "digest") \
        .agg(F.count(F.lit(1)).alias("run_count"))
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(nonempty("run_id")).select("name", "version_number", "run_id")
    failed = failed_runs(fetch_errors).select("run_id")
    vl = v.join(failed, "run_id", "left_anti").join(links, "run_id") \
        .select("dataset_name", "digest", "name", "version_number").distinct()
    vcounts = vl.groupBy("dataset_name", "digest").agg(
        F.count(F.lit(1)).alias("version_count"), F.count_distinct("name").alias("model_count"))
    keys = ["dataset_name", "digest"]
    joined = run_counts.join(vcounts, [run_counts[k].eqNullSafe(vcounts[k]) for k in keys],
                             "left")
    return joined.select(run_counts["dataset_name"], run_counts["digest"],
                         F.col("run_count").cast("bigint"),
                         F.coalesce("version_count", F.lit(0)).cast("bigint")
                         .alias("version_count"),
                         F.coalesce("model_count", F.lit(0)).cast("bigint").alias("model_count"))


def dataset_digest_changes(models, versions, runs, fetch_errors) -> DataFrame:
    """Per model and dataset name trained on two or more distinct digests."""
    vr = versions_with_runs(models, versions, runs, fetch_errors, ["dataset_inputs"])
    links = vr.select("name", "version_number", F.explode("dataset_inputs").alias("d")) \
        .select("name", "version_number", F.col("d.name").alias("dataset_name"),
                F.col("d.digest").alias("digest")) \
        .where(F.col("dataset_name").isNotNull())
    per = links.groupBy("name", "dataset_name").agg(
        F.count_distinct("digest").alias("digest_count"),
        F.count_distinct("version_number").alias("version_count"))
    return per.where(F.col("digest_count") >= 2).select(
        F.col("name").alias("model_name"), "dataset_name",
        F.col("digest_count").cast("bigint"), F.col("version_count").cast("bigint"))


def production_lineage_gaps(models, versions, runs, artifacts, fetch_errors) -> DataFrame:
    """Production versions whose provenance is incomplete, with one flag per gap."""
    v = listed_versions(models, versions, ["current_stage", "run_id"]) \
        .where(F.col("current_stage") == "Production")
    r = resolved_runs(runs, fetch_errors, ["tags", "dataset_inputs"]).select(
        "run_id", F.lit(True).alias("_resolved"),
        entry_value("tags", TAG_GIT_COMMIT).alias("_commit"),
        entry_value("tags", TAG_DATASETS).alias("_ds_tag"),
        F.when(F.col("dataset_inputs").isNotNull(), F.size("dataset_inputs")).otherwise(0)
        .alias("_n_inputs"))
    signed = model_descriptors(artifacts).where(F.col("signature_inputs").isNotNull()) \
        .select("run_id", F.lit(True).alias("_signed"))
    x = v.withColumn("_has_id", nonempty("run_id")) \
        .withColumn("run_id", spread_missing("run_id", "name", "version")) \
        .join(r, "run_id", "left").join(signed, "run_id", "left")
    has_id = F.col("_has_id")
    resolved = has_id & F.col("_resolved").isNotNull()
    flags = x.select(
        F.col("name").alias("model_name"), "version",
        (~has_id).alias("no_run"),
        (has_id & F.col("_resolved").isNull()).alias("run_failed"),
        (resolved & ~nonempty("_commit")).alias("no_git_commit"),
        (has_id & F.col("_signed").isNull()).alias("no_signature"),
        (resolved & (F.col("_n_inputs") == 0) & ~nonempty("_ds_tag")).alias("no_dataset"))
    flag_cols = ["no_run", "run_failed", "no_git_commit", "no_signature", "no_dataset"]
    any_flag = F.lit(False)
    for c in flag_cols:
        flags = flags.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
        any_flag = any_flag | F.col(c)
    return flags.where(any_flag)


def automl_lineage(models, versions, runs, experiments, fetch_errors) -> DataFrame:
    """Versions trained by AutoML experiments, with training table and target."""
    vr = versions_with_runs(models, versions, runs, fetch_errors, ["experiment_id"])
    x = vr.join(experiment_facts(experiments), "experiment_id", "left") \
        .where(nonempty("automl_training_table"))
    return x.select(F.col("name").alias("model_name"), "version_number", "run_id",
                    F.col("automl_training_table").alias("training_table"),
                    F.col("automl_target_col").alias("target_col"))


def deleted_lineage(models, versions, runs, experiments) -> DataFrame:
    """Versions whose run or experiment is deleted or gone."""
    v = listed_versions(models, versions, ["run_id"]).where(F.col("run_id") != "")
    r = latest_runs(runs, ["lifecycle_stage", "experiment_id"])
    e = experiments.select("experiment_id", F.col("lifecycle_stage").alias("_exp_stage"),
                           F.lit(True).alias("_exp_known"))
    x = v.join(r, "run_id").join(e, "experiment_id", "left").select(
        F.col("name").alias("model_name"), "version", "run_id",
        (F.col("lifecycle_stage") == "deleted").alias("run_deleted"),
        F.col("_exp_known").isNull().alias("experiment_missing"),
        F.coalesce(F.col("_exp_stage") == "deleted", F.lit(False)).alias("experiment_deleted"))
    return x.where(F.col("run_deleted") | F.col("experiment_missing")
                   | F.col("experiment_deleted"))


def failed_run_versions(models, versions, runs) -> DataFrame:
    """Versions registered from runs that did not finish successfully."""
    v = listed_versions(models, versions, ["run_id", "current_stage"])
    r = latest_runs(runs, ["status", "end_time"])
    return v.join(r, "run_id").where(~F.col("status").eqNullSafe(F.lit("FINISHED"))).select(
        F.col("name").alias("model_name"), "version", "run_id",
        F.col("status").alias("run_status"), F.col("end_time").alias("run_end_time"),
        "current_stage")


def _listed_with_resolved_runs(models, versions, runs, fetch_errors, cols) -> DataFrame:
    v = listed_versions(models, versions, ["run_id"]).where(nonempty("run_id"))
    return v.join(resolved_runs(runs, fetch_errors, cols), "run_id")


def experiment_owner_mismatch(models, versions, runs, experiments, fetch_errors) -> DataFrame:
    """Versions trained by someone other than the experiment's owner."""
    x = _listed_with_resolved_runs(models, versions, runs, fetch_errors,
                                   ["user_id", "experiment_id"])
    owners = experiments.select("experiment_id",
                                entry_value("tags", OWNER_TAG).alias("experiment_owner"))
    x = x.join(owners, "experiment_id")

    def norm(c):
        return F.translate(strip_space(F.col(c)), _ASCII_UPPER, _ASCII_LOWER)

    return x.where(F.col("user_id").isNotNull() & F.col("experiment_owner").isNotNull()
                   & (norm("user_id") != norm("experiment_owner"))).select(
        F.col("name").alias("model_name"), "version", "run_id",
        F.col("user_id").alias("run_user"), "experiment_owner")


def owner_directory(models, versions, runs, experiments, fetch_errors) -> DataFrame:
    """Per listed model: users who ran its training runs and experiment owners."""
    names = models.select("name").distinct()
    counts = listed_versions(models, versions, []).groupBy("name") \
        .agg(F.count(F.lit(1)).alias("version_count"))
    x = _listed_with_resolved_runs(models, versions, runs, fetch_errors,
                                   ["user_id", "experiment_id"])
    owners = experiments.select("experiment_id", entry_value("tags", OWNER_TAG).alias("_owner"))
    people = x.join(owners, "experiment_id", "left")
    users = people.select("name", "user_id").distinct().groupBy("name") \
        .agg(F.array_sort(F.collect_list("user_id")).alias("run_users"))
    exp_owners = people.where(F.col("_owner").isNotNull()).select("name", "_owner").distinct() \
        .groupBy("name").agg(F.array_sort(F.collect_list("_owner")).alias("experiment_owners"))
    empty = F.array().cast("array<string>")
    return names.join(users, "name", "left").join(exp_owners, "name", "left") \
        .join(counts, "name", "left").select(
        F.col("name").alias("model_name"),
        F.coalesce("run_users", empty).alias("run_users"),
        F.coalesce("experiment_owners", empty).alias("experiment_owners"),
        F.coalesce("version_count", F.lit(0)).cast("bigint").alias("version_count"))


def valued_versions(models, versions, runs, fetch_errors, metric: str) -> DataFrame:
    """Usable versions with a finite value of ``metric`` on their resolved run."""
    vr = versions_with_runs(models, versions, runs, fetch_errors, ["metrics"])
    return vr.select("name", "version_number", "run_id",
                     metric_value(metric).alias("metric_value")) \
        .where(F.col("metric_value").isNotNull())


def best_version_per_model(models, versions, runs, fetch_errors, metric: str = "auc",
                           higher_is_better: bool = True) -> DataFrame:
    """Per model, the version whose run scored best (ties to the larger version)."""
    vv = valued_versions(models, versions, runs, fetch_errors, metric)
    score = F.col("metric_value") if higher_is_better else -F.col("metric_value")
    best = F.max(F.struct(score.alias("s"), F.col("version_number"), F.col("run_id"),
                          F.col("metric_value")))
    return vv.groupBy("name").agg(best.alias("b")).select(
        F.col("name").alias("model_name"), F.col("b.version_number").alias("version_number"),
        F.col("b.run_id").alias("run_id"), F.col("b.metric_value").alias("metric_value"))


def model_metric_trend(models, versions, runs, fetch_errors, metric: str = "auc") -> DataFrame:
    """Per valued version, the change since the model's previous valued version.

    The previous version is found by rank within the model (see
    :mod:`regaudit.operators.ordered`), so a model with a very long version
    history is spread over many tasks.
    """
    vv = valued_versions(models, versions, runs, fetch_errors, metric) \
        .select("name", "version_number", "metric_value")
    prev = previous_in_group(vv, ["name"], "version_number",
                             {"version_number": "previous_version",
                              "metric_value": "previous_value"})
    return prev.select(F.col("name").alias("model_name"), "version_number", "metric_value",
                       "previous_version", "previous_value",
                       (F.col("metric_value") - F.col("previous_value")).alias("delta"))


def version_cadence(models, versions, fetch_errors) -> DataFrame:
    """Per model with two or more usable versions: first and last registration
    and the exact median gap between consecutive registrations."""
    v = usable_versions(models, versions, fetch_errors, ["creation_timestamp"]) \
        .select("name", "creation_timestamp")
    stats = v.groupBy("name").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("creation_timestamp").alias("first_created"),
        F.max("creation_timestamp").alias("last_created"))
    gaps = previous_in_group(v, ["name"], "creation_timestamp",
                             {"creation_timestamp": "_prev"}) \
        .select("name", (F.col("creation_timestamp") - F.col("_prev")).alias("gap"))
    median = median_by_group(gaps, ["name"], "gap", "median_gap_ms")
    return stats.where(F.col("version_count") >= 2).join(median, "name", "left").select(
        F.col("name").alias("model_name"), F.col("version_count").cast("bigint"),
        "first_created", "last_created", F.col("median_gap_ms").cast("double"))


def lineage_links(models, versions, runs, artifacts, fetch_errors):
    """Model-to-dataset and model-to-feature-table links through resolved runs.

    Returns ``(dataset_links, table_links)`` as distinct
    (model_name, dataset_name, digest) and (model_name, table_name) rows.
    """
    vr = versions_with_runs(models, versions, runs, fetch_errors, ["dataset_inputs"])
    datasets = vr.select(F.col("name").alias("model_name"),
                         F.explode("dataset_inputs").alias("d")).select(
        "model_name", F.col("d.name").alias("dataset_name"), F.col("d.digest").alias("digest")) \
        .distinct()
    ft = run_feature_tables(referenced_run_ids(versions), runs, artifacts, fetch_errors)
    tables = vr.select(F.col("name").alias("model_name"), "run_id").join(ft, "run_id") \
        .select("model_name", F.explode("tables").alias("table_name")).distinct()
    return datasets, tables
