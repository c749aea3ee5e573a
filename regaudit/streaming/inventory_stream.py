"""Maintain the registry inventory incrementally as records land.

All six landed tables are read as one stream of change keys. Each micro-batch maps its keys
to the models they affect (a run, its artifact files, its failed lookup or its experiment
affect every model with a version trained by that run), rebuilds the inventory rows of just
those models from what has landed by then, and replaces these models' rows in the stored
inventory. Buckets of the inventory that hold none of these models are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.operators import inventory as inv
from regaudit.session import ensure_checkpoint_dir
from regaudit.sources.landing import Landing, stream_landed
from regaudit.sources.schemas import INVENTORY
from regaudit.streaming.state import BucketedTable, state_dir_for


def change_keys(spark: SparkSession, root: str, max_files_per_trigger: int | None = None):
    """Stream of (kind, key), kind being ``model``, ``run`` or ``experiment``."""
    def keys(table: str, kind, key: str) -> DataFrame:
        return stream_landed(spark, root, table, max_files_per_trigger) \
            .select(kind.alias("kind"), F.col(key).alias("key"))

    failed = F.when(F.col("entity") == "versions", "model").otherwise(F.col("entity"))
    return (keys("registered_models", F.lit("model"), "name")
            .unionByName(keys("model_versions", F.lit("model"), "name"))
            .unionByName(keys("runs", F.lit("run"), "run_id"))
            .unionByName(keys("artifacts", F.lit("run"), "run_id"))
            .unionByName(keys("experiments", F.lit("experiment"), "experiment_id"))
            .unionByName(keys("fetch_errors", failed, "key")))


def affected_models(keys: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct names of the models touched by a batch of change keys."""
    of = lambda kind, name: keys.where(F.col("kind") == kind).select(F.col("key").alias(name))
    run_ids = of("run", "run_id").unionByName(
        runs.join(of("experiment", "experiment_id"), "experiment_id", "left_semi").select("run_id"))
    via_runs = versions.where("run_id != ''").join(run_ids, "run_id", "left_semi").select("name")
    return of("model", "name").unionByName(via_runs).distinct()


def start_inventory_stream(spark: SparkSession, root: str, state_dir: str,
                           available_now: bool = True, workspace_host: str = "",
                           max_files_per_trigger: int | None = None):
    """Start the incremental inventory; returns the running ``StreamingQuery``."""
    table = stored_inventory(spark, state_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        landing = Landing(spark, root)  # lists the files anew: tables grow between batches
        ensure_checkpoint_dir(spark)
        names = affected_models(batch, landing.model_versions, landing.runs).checkpoint()
        rows = inv.inventory_of_models(names, *landing.tables(), workspace_host=workspace_host)
        touched = table.touched(names, "name")
        others = table.read(batch_id, touched) \
            .join(names.withColumnRenamed("name", "model_name"), "model_name", "left_anti")
        table.write(others.unionByName(rows), batch_id, touched)

    writer = change_keys(spark, root, max_files_per_trigger).writeStream.foreachBatch(refresh) \
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_inventory(spark: SparkSession, state_dir: str) -> BucketedTable:
    """The inventory that the stream maintains below ``state_dir``."""
    return BucketedTable(spark, f"{state_dir}/table", INVENTORY, key="model_name")


def inventory_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Bring the incremental inventory up to date and return its current rows."""
    state_dir = state_dir or state_dir_for(spark, "inventory_stream", root)
    start_inventory_stream(spark, root, state_dir).awaitTermination()
    return stored_inventory(spark, state_dir).read()
