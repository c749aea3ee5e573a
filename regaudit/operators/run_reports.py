"""Tracking-server reports over runs: params and metrics in long form,
leaderboards, sweeps, durations, distinct users, activity and snapshot audits.

Per-experiment and per-user figures use ``groupBy`` with map-side partial
aggregation, so an experiment or service user owning a large share of runs is
combined before the shuffle. Top-k uses a ranked window that Spark limits
per partition before the exchange, so at most k rows per experiment and map
task are shuffled. Quantiles and distinct counts use mergeable sketches or
two-level aggregation, never a per-group collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.functions.entries import entries_map, entry_value, last_entries
from regaudit.functions.text import utc_date
from regaudit.operators.current import latest_runs
from regaudit.operators.runs import (TAG_GIT_COMMIT, TAG_GIT_REPO_URL, TAG_JOB_ID,
                                     provenance_columns)


def run_params_long(runs: DataFrame) -> DataFrame:
    """One row per run and parameter key (later entry wins)."""
    r = latest_runs(runs, ["params"])
    return r.select("run_id", F.explode(last_entries("params")).alias("p")) \
        .select("run_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"))


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and metric key with value, step and timestamp."""
    r = latest_runs(runs, ["metrics"])
    return r.select("run_id", F.explode(last_entries("metrics")).alias("m")).select(
        "run_id", F.col("m.key").alias("key"), F.col("m.value").alias("value"),
        F.col("m.step").alias("step"), F.col("m.timestamp").alias("timestamp"))


def metric_value(metric: str):
    """A run's value of ``metric`` (later entry wins), NULL unless finite."""
    v = entry_value("metrics", metric)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def top_runs_by_metric(runs: DataFrame, metric: str = "auc", k: int = 5,
                       higher_is_better: bool = True) -> DataFrame:
    """Per experiment, the k best active runs on ``metric``."""
    r = latest_runs(runs, ["experiment_id", "lifecycle_stage", "metrics"]) \
        .where(F.col("lifecycle_stage") == "active") \
        .select("experiment_id", "run_id", metric_value(metric).alias("value")) \
        .where(F.col("value").isNotNull())
    order = F.col("value").desc() if higher_is_better else F.col("value").asc()
    w = Window.partitionBy("experiment_id").orderBy(order, F.col("run_id").asc())
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("experiment_id", F.col("rank").cast("int"), "run_id", "value")


def param_sweep_summary(runs: DataFrame) -> DataFrame:
    """Per experiment and parameter: runs setting it, distinct values, mode."""
    r = latest_runs(runs, ["experiment_id", "params"])
    p = r.select("experiment_id", F.explode(last_entries("params")).alias("p")) \
        .select("experiment_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"))
    per_value = p.groupBy("experiment_id", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    mode = F.min(F.when(F.col("value").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("value"))))
    return per_value.groupBy("experiment_id", "key").agg(
        F.sum("n").cast("bigint").alias("run_count"),
        F.count("value").cast("bigint").alias("distinct_values"),
        mode["value"].alias("most_common_value"))


def finished_durations(runs: DataFrame) -> DataFrame:
    """Latest snapshot of finished runs with a valid end: experiment and duration."""
    r = latest_runs(runs, ["experiment_id", "status", "start_time", "end_time"])
    return r.where((F.col("status") == "FINISHED") & F.col("end_time").isNotNull()
                   & (F.col("end_time") >= F.col("start_time"))) \
        .select("experiment_id", (F.col("end_time") - F.col("start_time")).alias("duration"))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per experiment: count, min, max and mean duration of finished runs."""
    return finished_durations(runs).groupBy("experiment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("run_count"),
        F.min("duration").alias("min_ms"), F.max("duration").alias("max_ms"),
        F.avg("duration").cast("double").alias("mean_ms"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per experiment: approximate p50, p90 and p99 of finished-run durations.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so one
    pass with map-side merging suffices; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return finished_durations(runs).groupBy("experiment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("run_count"), q.alias("q")).select(
        "experiment_id", "run_count", F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"))


def approx_distinct_users(runs: DataFrame, sketch: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per experiment: run count and distinct launching users.

    By default the count is exact and cheap: a two-level aggregation whose
    first level, combined map-side, ships only distinct (experiment, user)
    pairs, fewer bytes than one HyperLogLog buffer per experiment and map
    task. ``sketch=True`` uses a HyperLogLog++ estimate (relative error
    ``rsd``) instead, for experiments with very many users.
    """
    r = latest_runs(runs, ["experiment_id", "user_id"])
    if sketch:
        return r.groupBy("experiment_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("run_count"),
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))
    pairs = r.groupBy("experiment_id", "user_id").agg(F.count(F.lit(1)).alias("_runs"))
    return pairs.groupBy("experiment_id").agg(
        F.sum("_runs").cast("bigint").alias("run_count"),
        F.count("user_id").cast("bigint").alias("approx_users"))


def run_status_daily(runs: DataFrame) -> DataFrame:
    """Runs started per UTC day and status, plus one total row per day."""
    r = latest_runs(runs, ["status", "start_time"]).select(
        utc_date("start_time").alias("day"), "status")
    g = r.rollup("day", "status").agg(F.count(F.lit(1)).alias("runs"),
                                      F.grouping_id().alias("_gid"))
    return g.where(F.col("_gid") < 3).select("day", "status", F.col("runs").cast("bigint"))


def runs_by_tag(runs: DataFrame, key: str, value: str) -> DataFrame:
    """Runs whose tag ``key`` holds exactly ``value`` (later entry wins)."""
    r = latest_runs(runs, ["experiment_id", "status", "user_id", "start_time", "tags"])
    m = entries_map("tags")
    return r.where(F.map_contains_key(m, F.lit(key)) & (m.getItem(key) == F.lit(value))) \
        .select("run_id", "experiment_id", "status", "user_id", "start_time")


def run_state_changes(runs: DataFrame) -> DataFrame:
    """Runs landed more than once, with first and last landed status."""
    snaps = runs.select("run_id", "fetched_at", "status").distinct()
    g = snaps.groupBy("run_id").agg(
        F.min(F.struct("fetched_at", "status")).alias("first"),
        F.max(F.struct("fetched_at", "status")).alias("last"),
        F.count(F.lit(1)).alias("snapshots"))
    return g.where(F.col("snapshots") >= 2).select(
        "run_id", F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"),
        F.col("snapshots").cast("bigint"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("status_changed"))


def version_refs(versions: DataFrame) -> DataFrame:
    """Distinct (run_id, name, version) references, empty run ids dropped."""
    return versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select("run_id", "name", "version").distinct()


def _version_rollup(runs_keyed: DataFrame, key: str, versions: DataFrame,
                    with_models_list: bool) -> DataFrame:
    """Per ``key`` of runs: run count, versions and models trained by them."""
    run_counts = runs_keyed.groupBy(key).agg(F.count(F.lit(1)).alias("run_count"))
    linked = runs_keyed.select(key, "run_id").join(version_refs(versions), "run_id")
    pairs = linked.select(key, "name", "version").distinct()
    vcounts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("version_count"),
                                     F.count_distinct("name").alias("model_count"))
    out = run_counts.join(vcounts, key, "left")
    if with_models_list:
        names = pairs.select(key, "name").distinct().groupBy(key) \
            .agg(F.array_sort(F.collect_list("name")).alias("models"))
        out = out.join(names, key, "left") \
            .withColumn("models", F.coalesce("models", F.array().cast("array<string>")))
    return out.withColumn("run_count", F.col("run_count").cast("bigint")) \
        .withColumn("version_count", F.coalesce("version_count", F.lit(0)).cast("bigint")) \
        .withColumn("model_count", F.coalesce("model_count", F.lit(0)).cast("bigint"))


def job_produced_models(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per scheduled job: runs it produced and the models and versions from them."""
    r = latest_runs(runs, ["tags"]).select("run_id", entry_value("tags", TAG_JOB_ID)
                                           .alias("job_id")) \
        .where(F.col("job_id").isNotNull() & (F.col("job_id") != ""))
    return _version_rollup(r, "job_id", versions, True) \
        .select("job_id", "run_count", "version_count", "models")


def notebook_lineage(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per source notebook or path: runs launched from it and versions they produced."""
    r = latest_runs(runs, ["tags"]).withColumn("m", entries_map("tags")) \
        .select("run_id", provenance_columns(F.col("m"))[0].alias("source_path")) \
        .where(F.col("source_path") != "")
    return _version_rollup(r, "source_path", versions, False) \
        .select("source_path", "run_count", "version_count", "model_count")


def git_commit_lineage(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per repository and commit: runs trained from it and versions they produced."""
    r = latest_runs(runs, ["tags"]).select(
        "run_id", entry_value("tags", TAG_GIT_REPO_URL).alias("repo_url"),
        entry_value("tags", TAG_GIT_COMMIT).alias("git_commit")) \
        .where((F.col("repo_url") != "") & (F.col("git_commit") != "")) \
        .withColumn("_key", F.struct("repo_url", "git_commit"))
    out = _version_rollup(r.drop("repo_url", "git_commit"), "_key", versions, True)
    return out.select(F.col("_key.repo_url").alias("repo_url"),
                      F.col("_key.git_commit").alias("git_commit"),
                      "run_count", "version_count", "models")


def user_activity(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per user: runs launched, finished, and versions and models from them."""
    r = latest_runs(runs, ["user_id", "status"])
    finished = r.groupBy("user_id").agg(
        F.count_if(F.col("status") == "FINISHED").cast("bigint").alias("finished_count"))
    out = _version_rollup(r.select("run_id", "user_id"), "user_id", versions, False)
    return out.join(finished, "user_id").select(
        "user_id", "run_count", "finished_count", "version_count", "model_count")


def runs_without_experiment(runs: DataFrame, experiments: DataFrame,
                            versions: DataFrame) -> DataFrame:
    """Runs whose experiment is not landed, with the versions depending on them."""
    r = latest_runs(runs, ["experiment_id"]) \
        .join(experiments.select("experiment_id"), "experiment_id", "left_anti")
    counts = version_refs(versions).select("run_id", "name", "version").distinct() \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("version_count"))
    return r.join(counts, "run_id", "left").select(
        "run_id", "experiment_id",
        F.coalesce("version_count", F.lit(0)).cast("bigint").alias("version_count"))
