"""Current state of each registry entity from its landed snapshots.

Landing is at-least-once: listing pages overlap, runs are re-fetched while
they run, and failed lookups are retried. Each entity is therefore reduced to
the row with the latest ``fetched_at`` for its key. The reduction is a
``row_number() = 1`` window, which Spark executes as a partial per-partition
group limit before the shuffle, so only one row per key and map task moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regaudit.functions.entries import entries_map, entry_value, tag_map


def latest_rows(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """The row with the largest ``order`` value per key (ties are identical copies)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def spread_missing(key: str, *identity: str) -> Column:
    """``key`` for a left join, with missing values made distinct.

    A NULL or empty key matches nothing, yet all such rows would meet in one task. They get
    a key of their own instead, made of the columns that identify the row; it starts with a
    character that no real key has.
    """
    own = F.concat(F.lit("\0"), F.xxhash64(*identity).cast("string"))
    return F.when(F.col(key) != "", F.col(key)).otherwise(own)


def current_models(models: DataFrame) -> DataFrame:
    """One row per registered model name, from its latest listing row.

    ``listed_rows`` counts all listing rows of the name, repeats included.
    """
    counts = models.groupBy("name").agg(F.count(F.lit(1)).alias("listed_rows"))
    latest = latest_rows(models, ["name"])
    return latest.join(counts, "name").select(
        "name", "description", "creation_timestamp", "last_updated_timestamp",
        entries_map("tags").alias("tags"), "listed_rows")


def listed_models(models: DataFrame) -> DataFrame:
    """Model names with the description of their latest listing row."""
    return latest_rows(models.select("name", "description", "fetched_at"), ["name"]) \
        .select("name", "description")


def current_versions(versions: DataFrame) -> DataFrame:
    """One row per (model name, version text), from its latest listing row.

    Tags become a map (later entry wins) and NULL aliases an empty list.
    """
    latest = latest_rows(versions, ["name", "version"])
    return latest.select(
        "name", "version", "list_pos", "status", "description", "source", "run_id",
        "run_link", "creation_timestamp", "last_updated_timestamp", "current_stage",
        entries_map("tags").alias("tags"),
        F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"),
        "fetched_at")


def latest_versions(versions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest listing row per (name, version), keeping only ``columns``."""
    if columns is not None:
        keep = list(dict.fromkeys(["name", "version", "fetched_at", *columns]))
        versions = versions.select(*keep)
    return latest_rows(versions, ["name", "version"])


def latest_runs(runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest landed snapshot per run id, keeping only ``columns``."""
    if columns is not None:
        keep = list(dict.fromkeys(["run_id", "fetched_at", *columns]))
        runs = runs.select(*keep)
    return latest_rows(runs, ["run_id"])


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per run id from its latest snapshot, with tags, params and
    metrics as maps, the dataset count and the number of landed snapshots."""
    snapshots = runs.groupBy("run_id").agg(F.count_distinct("fetched_at").alias("snapshots"))
    latest = latest_rows(runs, ["run_id"])
    return latest.join(snapshots, "run_id").select(
        "run_id", "experiment_id", "artifact_uri", "run_name", "status", "user_id",
        "start_time", "end_time", "lifecycle_stage",
        entries_map("tags").alias("tags"),
        entries_map("params").alias("params"),
        entries_map("metrics").alias("metrics"),
        F.when(F.col("dataset_inputs").isNull(), F.lit(0))
        .otherwise(F.size("dataset_inputs")).cast("int").alias("dataset_count"),
        "snapshots")


OWNER_TAG = "mlflow.ownerEmail"
AUTOML_TABLE_TAG = "_databricks_automl.table_name"
AUTOML_TARGET_TAG = "_databricks_automl.target_col"


def current_experiments(experiments: DataFrame) -> DataFrame:
    """One row per experiment with its tag map and owner and AutoML tags."""
    return experiments.select(
        "experiment_id", "name", "lifecycle_stage",
        entry_value("tags", OWNER_TAG).alias("owner_email"),
        entry_value("tags", AUTOML_TABLE_TAG).alias("automl_training_table"),
        entry_value("tags", AUTOML_TARGET_TAG).alias("automl_target_col"),
        entries_map("tags").alias("tags"))


def normalize_tags(models: DataFrame, versions: DataFrame, runs: DataFrame,
                   experiments: DataFrame) -> DataFrame:
    """Tag lists of all entities as one map per current entity."""
    def one(df: DataFrame, entity: str, keys: list[str], dedup: bool) -> DataFrame:
        cur = latest_rows(df.select(*keys, "tags", "fetched_at"), keys) if dedup else df
        return cur.select(F.lit(entity).alias("entity"),
                          F.array(*[F.col(k) for k in keys]).alias("entity_key"),
                          tag_map(cur).alias("tags"))
    return (one(models, "model", ["name"], True)
            .unionByName(one(versions, "version", ["name", "version"], True))
            .unionByName(one(runs, "run", ["run_id"], True))
            .unionByName(one(experiments, "experiment", ["experiment_id"], False)))
