"""Catalog reports over models and versions: stages, aliases, gaps, growth,
orphans, search, and checks of the landed tables.

Per-model and per-stage figures are ``groupBy`` aggregates with map-side
partial aggregation, so a model holding a large share of all versions is
combined before the shuffle rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.text import casefolded, error_code, first_code_points, folded_name
from regaudit.functions.text import utc_date
from regaudit.functions.versions import is_py_int, py_int
from regaudit.operators.current import latest_versions, listed_models, spread_missing
from regaudit.operators.inventory import missing_run_message
from regaudit.operators.ordered import previous_in_group
from regaudit.operators.versions import (failed_listings, failed_runs, listed_versions,
                                         usable_versions)

STAGES = ("None", "Staging", "Production", "Archived")


def latest_versions_by_stage(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model and stage, the highest integer version in that stage."""
    v = listed_versions(models, versions, ["current_stage", "run_id"]) \
        .where(F.col("version_number").isNotNull() & F.col("current_stage").isNotNull())
    best = F.max(F.struct(F.col("version_number"), (-F.col("list_pos")).alias("neg_pos"),
                          F.col("run_id")))
    return v.groupBy("name", "current_stage").agg(best.alias("b")).select(
        F.col("name").alias("model_name"), F.col("current_stage").alias("stage"),
        F.col("b.version_number").alias("latest_version"), F.col("b.run_id").alias("run_id"))


def alias_assignments(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Each model alias with the highest version carrying it and its holder count."""
    v = listed_versions(models, versions, ["aliases"]) \
        .where(F.col("version_number").isNotNull())
    a = v.select("name", "version_number", F.explode("aliases").alias("alias")) \
        .where(F.col("alias").isNotNull())
    return a.groupBy("name", "alias").agg(
        F.max("version_number").alias("version_number"),
        F.count_distinct("version_number").cast("int").alias("holders")) \
        .withColumnRenamed("name", "model_name")


def stage_counts(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Per listed model, versions per stage (all zero for a model without any)."""
    v = latest_versions(versions, ["current_stage"])
    stage = F.col("current_stage")
    counts = v.groupBy("name").agg(
        *[F.count_if(stage == s).alias(f"{s.lower()}_count") for s in STAGES],
        F.count_if(stage.isNull() | ~stage.isin(*STAGES)).alias("other_count"),
        F.count(F.lit(1)).alias("total_count"))
    names = models.select("name").distinct()
    cols = [f"{s.lower()}_count" for s in STAGES] + ["other_count", "total_count"]
    return names.join(counts, "name", "left").select(
        F.col("name").alias("model_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def orphan_versions(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions of unlisted models, with a listed name equal under case folding."""
    names = models.select("name").distinct()
    cur = latest_versions(versions, ["run_id"]).join(names, "name", "left_anti")
    folded = names.select(casefolded("name").alias("_fold"), "name") \
        .groupBy("_fold").agg(F.min("name").alias("case_match"))
    return cur.withColumn("_fold", casefolded("name")) \
        .join(folded, "_fold", "left") \
        .select("name", "version", "run_id", "case_match")


def model_summary(models: DataFrame, versions: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """One catalog row per listed model."""
    listed = listed_models(models)
    v = latest_versions(versions, ["list_pos", "current_stage", "last_updated_timestamp"]) \
        .withColumn("n", py_int("version"))
    latest = F.max(F.when(F.col("n").isNotNull(),
                          F.struct(F.col("n"), (-F.col("list_pos")).alias("neg_pos"),
                                   F.col("current_stage"))))
    per_model = v.groupBy("name").agg(
        F.count(F.lit(1)).alias("version_count"),
        latest.alias("_latest"),
        F.max(F.when(F.col("current_stage") == "Production", F.col("n")))
        .alias("production_version"),
        F.max("last_updated_timestamp").alias("last_updated"),
        F.count_if(F.col("n").isNull()).alias("_invalid"))
    failed = failed_listings(fetch_errors).select("name", F.lit(True).alias("_failed"))
    return listed.join(per_model, "name", "left").join(failed, "name", "left").select(
        F.col("name").alias("model_name"), "description",
        F.coalesce("version_count", F.lit(0)).cast("bigint").alias("version_count"),
        F.col("_latest.n").alias("latest_version"),
        F.col("_latest.current_stage").alias("latest_stage"),
        "production_version", "last_updated",
        (F.col("_failed").isNotNull() | F.coalesce(F.col("_invalid") > 0, F.lit(False)))
        .alias("has_error"))


def version_gaps(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model, version numbers missing between 1 and the highest."""
    v = listed_versions(models, versions, [])
    n = F.col("version_number")
    per = v.groupBy("name").agg(
        F.max(n).alias("max_version"),
        F.count_distinct(F.when(n >= 1, n)).alias("present_count"),
        F.count_if(n.isNull()).alias("invalid_count"))
    return per.where(F.col("max_version") >= 1).select(
        F.col("name").alias("model_name"), "max_version",
        F.col("present_count").cast("bigint"),
        (F.col("max_version") - F.col("present_count")).cast("bigint").alias("missing_count"),
        F.col("invalid_count").cast("bigint"))


def stale_models(models: DataFrame, versions: DataFrame, as_of_ms: int,
                 days: int = 365) -> DataFrame:
    """Models with a Production version but no new version for ``days`` days."""
    v = listed_versions(models, versions, ["creation_timestamp", "current_stage"])
    per = v.groupBy("name").agg(
        F.max("creation_timestamp").alias("last_created"),
        F.count_if(F.col("current_stage") == "Production").alias("production_versions"))
    day_ms = 86400000
    cutoff = F.lit(int(as_of_ms) - int(days) * day_ms).cast("bigint")
    return per.where((F.col("production_versions") > 0) & (F.col("last_created") < cutoff)) \
        .select(F.col("name").alias("model_name"), "last_created",
                F.col("production_versions").cast("bigint"),
                F.floor((F.lit(int(as_of_ms)).cast("bigint") - F.col("last_created"))
                        / F.lit(day_ms)).cast("bigint").alias("days_since"))


def shared_run_versions(versions: DataFrame) -> DataFrame:
    """Runs registered as two or more model versions."""
    refs = versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select("run_id", "name", "version").distinct()
    per = refs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_distinct("name").alias("model_count"))
    names = refs.select("run_id", "name").distinct().groupBy("run_id") \
        .agg(F.array_sort(F.collect_list("name")).alias("models"))
    return per.where(F.col("version_count") >= 2).join(names, "run_id").select(
        "run_id", F.col("version_count").cast("bigint"), F.col("model_count").cast("bigint"),
        "models")


def name_case_collisions(models: DataFrame) -> DataFrame:
    """Distinct names that coincide once case, Unicode form and edge space are folded."""
    names = models.select("name").distinct().withColumn("folded_name", folded_name("name"))
    return names.groupBy("folded_name").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count(F.lit(1)).cast("int").alias("name_count")) \
        .where(F.col("name_count") >= 2)


def versions_by_model_name(versions: DataFrame, name: str) -> DataFrame:
    """All versions of one model by exact name (no pattern matching)."""
    v = versions.where(F.col("name") == F.lit(name))
    return latest_versions(v, ["list_pos", "status", "current_stage", "run_id"]).select(
        "name", "version", "list_pos", "status", "current_stage", "run_id")


def registry_growth_monthly(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions per creation month and stage, month subtotals and a grand total."""
    v = listed_versions(models, versions, ["creation_timestamp", "current_stage"]) \
        .select(F.date_format(utc_date("creation_timestamp"), "yyyy-MM").alias("month"),
                F.col("current_stage").alias("stage"))
    r = v.rollup("month", "stage").agg(F.count(F.lit(1)).alias("versions"),
                                       F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "month", "stage",
                    F.col("versions").cast("bigint"))


def pending_run_fetches(versions: DataFrame, runs: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Run ids versions need that are neither landed nor recorded as failed."""
    refs = versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select("run_id", "name", "version").distinct()
    landed = runs.select("run_id").distinct()
    failed = fetch_errors.where(F.col("entity") == "run").select(F.col("key").alias("run_id")) \
        .distinct()
    pending = refs.join(landed, "run_id", "left_anti").join(failed, "run_id", "left_anti")
    return pending.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("version_count"))


def run_errors(models: DataFrame, versions: DataFrame, runs: DataFrame,
               fetch_errors: DataFrame) -> DataFrame:
    """Usable versions whose run lookup failed, with the inventory's error text."""
    v = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where(F.col("run_id").isNotNull() & (F.col("run_id") != ""))
    landed = runs.select("run_id").distinct().withColumn("_landed", F.lit(True))
    failed = failed_runs(fetch_errors)
    x = v.join(landed, "run_id", "left").join(failed, "run_id", "left") \
        .where(F.col("message").isNotNull() | F.col("_landed").isNull())
    error = F.when(F.col("message").isNotNull(), first_code_points(F.col("message"))) \
        .otherwise(first_code_points(missing_run_message(F.col("run_id"))))
    return x.select(F.col("name").alias("model_name"), "version_number", "run_id",
                    error.alias("extraction_error"))


def error_summary(fetch_errors: DataFrame) -> DataFrame:
    """Recorded lookup failures by entity and error code."""
    e = fetch_errors.distinct().withColumn("code", error_code(F.col("message")))
    return e.groupBy("entity", "code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("key").alias("distinct_keys"),
        F.max("fetched_at").alias("latest_fetched_at"))


# Keys that identify a landed row: rows equal in them are identical copies.
ROW_IDENTITY = {
    "registered_models": ["fetched_at", "name"],
    "model_versions": ["fetched_at", "name", "version"],
    "runs": ["fetched_at", "run_id"],
    "fetch_errors": ["entity", "fetched_at", "key"],
}

VALIDATION_RULES = [
    ("registered_models", "repeated_row"),
    ("model_versions", "repeated_row"),
    ("model_versions", "invalid_version"),
    ("model_versions", "unknown_model"),
    ("model_versions", "missing_run"),
    ("runs", "repeated_row"),
    ("runs", "superseded_snapshot"),
    ("runs", "unknown_experiment"),
    ("experiments", "untagged"),
    ("artifacts", "unknown_run"),
    ("fetch_errors", "repeated_row"),
]


def _repeats(df: DataFrame, table: str) -> DataFrame:
    keys = ROW_IDENTITY[table]
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.sum(F.col("n") - 1).alias("bad_rows"),
                      F.sum("n").alias("total_rows")) \
        .select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("rule"),
                F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"))


def _rule_counts(df: DataFrame, table: str, rules: dict) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count_if(cond).alias(rule) for rule, cond in rules.items()])
    stack = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
    return agg.selectExpr(f"'{table}' AS table_name",
                          f"stack({len(rules)}, {stack}) AS (rule, bad_rows)",
                          "total_rows") \
        .select("table_name", "rule", F.col("bad_rows").cast("bigint"),
                F.col("total_rows").cast("bigint"))


def source_validation(models: DataFrame, versions: DataFrame, runs: DataFrame,
                      experiments: DataFrame, artifacts: DataFrame,
                      fetch_errors: DataFrame) -> DataFrame:
    """Rule violations in the landed tables, one row per table and rule."""
    names = models.select("name").distinct().withColumn("_listed", F.lit(True))
    run_ids = runs.select("run_id").distinct().withColumn("_landed", F.lit(True))
    exp_ids = experiments.select("experiment_id").distinct().withColumn("_known", F.lit(True))

    v = versions.select("name", "version", (F.coalesce("run_id", F.lit("")) != "").alias("_has_run"),
                        spread_missing("run_id", "name", "version", "list_pos").alias("run_id")) \
        .join(names, "name", "left") \
        .join(run_ids, "run_id", "left")
    v_rules = _rule_counts(v, "model_versions", {
        "invalid_version": ~is_py_int("version"),
        "unknown_model": F.col("_listed").isNull(),
        "missing_run": F.col("_has_run") & F.col("_landed").isNull(),
    })
    newest = runs.groupBy("run_id").agg(F.max("fetched_at").alias("_newest"))
    r = runs.select("run_id", "experiment_id", "fetched_at").join(newest, "run_id") \
        .join(exp_ids, "experiment_id", "left")
    r_rules = _rule_counts(r, "runs", {
        "superseded_snapshot": F.col("fetched_at") < F.col("_newest"),
        "unknown_experiment": F.col("_known").isNull(),
    })
    e_rules = _rule_counts(experiments, "experiments", {
        "untagged": F.col("tags").isNull() | (F.size("tags") == 0),
    })
    a = artifacts.select("run_id").join(run_ids, "run_id", "left")
    a_rules = _rule_counts(a, "artifacts", {"unknown_run": F.col("_landed").isNull()})
    parts = [_repeats(models, "registered_models"), _repeats(versions, "model_versions"),
             _repeats(runs, "runs"), _repeats(fetch_errors, "fetch_errors"),
             v_rules, r_rules, e_rules, a_rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def version_stage_history(versions: DataFrame) -> DataFrame:
    """Stage changes of each model version across its landed snapshots.

    One row per snapshot whose ``current_stage`` differs (NULL-safe) from the
    version's previous snapshot by ``fetched_at``: the landing time and the
    stages before and after. The first snapshot of a version is not a change.
    Ordering uses ranks within each version, so a version landed very often
    is still spread over many tasks.
    """
    snaps = versions.select("name", "version", "fetched_at", "current_stage").distinct()
    prev = previous_in_group(snaps, ["name", "version"], "fetched_at",
                             {"current_stage": "from_stage", "fetched_at": "_prev_at"})
    return prev.where(F.col("_prev_at").isNotNull()
                      & ~F.col("from_stage").eqNullSafe(F.col("current_stage"))).select(
        F.col("name").alias("model_name"), "version", "fetched_at", "from_stage",
        F.col("current_stage").alias("to_stage"))
