"""Model versions: which rows the inventory uses, and the placeholder rows.

A model's versions are used in listing order up to its first version text
that is not an integer; that text ends the model with one ERROR row. A model
whose version listing failed yields only an ERROR row, and a model whose
listing succeeded but was empty yields one NO_VERSIONS row.

Per-model facts (failed listing, first invalid version) are computed with
partially aggregated ``groupBy`` and joined back by name, so a model holding
a large share of all versions is combined map-side instead of landing in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.entries import entries_map
from regaudit.functions.jsontext import map_json
from regaudit.functions.text import first_code_points, py_repr
from regaudit.functions.versions import is_py_int, py_int
from regaudit.operators.current import latest_rows, latest_versions, listed_models

INVALID_VERSION_PREFIX = "invalid literal for int() with base 10: "


def failed_listings(fetch_errors: DataFrame) -> DataFrame:
    """Models whose version listing failed: ``name`` and latest ``message``."""
    errs = fetch_errors.where(F.col("entity") == "versions") \
        .select(F.col("key").alias("name"), "message", "fetched_at")
    return latest_rows(errs, ["name"]).select("name", "message")


def failed_runs(fetch_errors: DataFrame) -> DataFrame:
    """Runs whose lookup failed: ``run_id`` and latest ``message``."""
    errs = fetch_errors.where(F.col("entity") == "run") \
        .select(F.col("key").alias("run_id"), "message", "fetched_at")
    return latest_rows(errs, ["run_id"]).select("run_id", "message")


def listed_versions(models: DataFrame, versions: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """Latest row per (name, version) of listed models, with the model
    description (``model_description``) and ``version_number`` (NULL when the
    text is not an integer)."""
    if columns is not None:
        columns = list(dict.fromkeys(["list_pos", *columns]))
    cur = latest_versions(versions, columns)
    listed = listed_models(models).withColumnRenamed("description", "model_description")
    return cur.join(listed, "name").withColumn("version_number", py_int("version"))


def first_invalid(listed: DataFrame) -> DataFrame:
    """Per model, the invalid version text with the smallest list position."""
    return listed.where(F.col("version_number").isNull()) \
        .groupBy("name") \
        .agg(F.min(F.struct("list_pos", "version")).alias("_first")) \
        .select("name", F.col("_first.list_pos").alias("first_invalid_pos"),
                F.col("_first.version").alias("first_invalid_version"))


def usable_versions(models: DataFrame, versions: DataFrame, fetch_errors: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """Version rows the inventory emits: listed model, listing not failed,
    integer version text before the model's first invalid one."""
    listed = listed_versions(models, versions, columns)
    bad = first_invalid(listed)
    failed = failed_listings(fetch_errors).select("name")
    return (listed.join(failed, "name", "left_anti")
            .join(bad, "name", "left")
            .where(F.col("version_number").isNotNull()
                   & (F.col("first_invalid_pos").isNull()
                      | (F.col("list_pos") < F.col("first_invalid_pos"))))
            .drop("first_invalid_pos", "first_invalid_version"))


def version_details(models: DataFrame, versions: DataFrame,
                    fetch_errors: DataFrame) -> DataFrame:
    """Inventory columns 1-12 for each usable version."""
    v = usable_versions(models, versions, fetch_errors)
    return version_columns(v)


def version_columns(v: DataFrame) -> DataFrame:
    """Project usable version rows to inventory columns 1-12."""
    return v.select(
        F.col("name").alias("model_name"),
        F.coalesce("model_description", F.lit("")).alias("model_description"),
        "version_number",
        F.col("status").alias("version_status"),
        F.coalesce("description", F.lit("")).alias("version_description"),
        F.coalesce("source", F.lit("")).alias("version_source"),
        F.coalesce("run_id", F.lit("")).alias("version_run_id"),
        F.coalesce("run_link", F.lit("")).alias("version_run_link"),
        F.col("creation_timestamp").alias("version_creation_ts"),
        F.col("last_updated_timestamp").alias("version_last_updated_ts"),
        F.col("current_stage").alias("version_current_stage"),
        map_json(entries_map("tags")).alias("version_tags"))


def join_model_versions(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Every listed version of every listed model, invalid texts included."""
    cur = latest_versions(versions, ["list_pos", "status", "current_stage", "run_id"])
    listed = listed_models(models)
    return cur.join(listed, "name").select(
        F.col("name").alias("model_name"), F.col("description").alias("model_description"),
        "version", "list_pos", "status", "current_stage", "run_id")


def _placeholder(df: DataFrame, number: int, status: str, error) -> DataFrame:
    return df.select(
        F.col("name").alias("model_name"),
        F.coalesce("description", F.lit("")).alias("model_description"),
        F.lit(number).cast("bigint").alias("version_number"),
        F.lit(status).alias("version_status"),
        error.cast("string").alias("extraction_error"))


def models_without_versions(models: DataFrame, versions: DataFrame,
                            fetch_errors: DataFrame) -> DataFrame:
    """NO_VERSIONS rows for listed models with an empty, successful listing."""
    listed = listed_models(models)
    names = versions.select("name").distinct()
    failed = failed_listings(fetch_errors).select("name")
    empty = listed.join(names, "name", "left_anti").join(failed, "name", "left_anti")
    return _placeholder(empty, 0, "NO_VERSIONS", F.lit(None))


def model_errors(models: DataFrame, versions: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """ERROR rows: one per listed model whose listing failed (latest message)
    or that has a version text that is not an integer (the int() error of the
    first such text)."""
    listed = listed_models(models)
    failed = failed_listings(fetch_errors)
    listing = listed.join(failed, "name")
    bad = first_invalid(listed_versions(models, versions, ["list_pos"]))
    invalid = (listed.join(failed.select("name"), "name", "left_anti")
               .join(bad, "name")
               .withColumn("message", F.concat(F.lit(INVALID_VERSION_PREFIX),
                                               py_repr("first_invalid_version"))))
    both = listing.select("name", "description", "message") \
        .unionByName(invalid.select("name", "description", "message"))
    return _placeholder(both, -1, "ERROR", first_code_points(F.col("message")))


QUARANTINE_REASONS = ("unknown_model", "listing_failed", "invalid_version", "after_invalid")


def quarantine_versions(models: DataFrame, versions: DataFrame,
                        fetch_errors: DataFrame) -> DataFrame:
    """Distinct version rows the inventory cannot use, with the first reason."""
    rows = versions.select("name", "version", "list_pos", "fetched_at").distinct()
    names = models.select("name").distinct().withColumn("_listed", F.lit(True))
    failed = failed_listings(fetch_errors).select("name").withColumn("_failed", F.lit(True))
    bad = rows.where(~is_py_int("version")).groupBy("name") \
        .agg(F.min("list_pos").alias("_first_bad"))
    tagged = (rows.join(names, "name", "left").join(failed, "name", "left")
              .join(bad, "name", "left"))
    reason = (F.when(F.col("_listed").isNull(), F.lit("unknown_model"))
              .when(F.col("_failed").isNotNull(), F.lit("listing_failed"))
              .when(~is_py_int("version"), F.lit("invalid_version"))
              .when(F.col("_first_bad") < F.col("list_pos"), F.lit("after_invalid")))
    return tagged.select("name", "version", "list_pos", "fetched_at", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


__all__ = ["failed_listings", "failed_runs", "listed_versions", "first_invalid",
           "usable_versions", "version_details", "version_columns", "join_model_versions",
           "models_without_versions", "model_errors", "quarantine_versions",
           "latest_rows"]
