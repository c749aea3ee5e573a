"""Keep the latest state of every run as run snapshots stream in.

Snapshots arrive in any order and may repeat. Each micro-batch is merged with the buckets of
the stored table that hold its runs and leaves, per run, the snapshot with the largest ``fetched_at``: an older snapshot
arriving late never replaces a newer one, and a batch replayed after a restart changes
nothing. The stored table itself has one row per run. Progress is kept in the stream's
checkpoint, so a restart resumes with the first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.operators.current import latest_rows
from regaudit.sources.landing import stream_landed
from regaudit.streaming.state import BucketedTable, state_dir_for

STATE = "run_id string, status string, end_time bigint, fetched_at timestamp"
COLUMNS = ["run_id", "status", "end_time", "fetched_at"]


def stored_runs(spark: SparkSession, state_dir: str) -> BucketedTable:
    """The table that the stream maintains below ``state_dir``."""
    return BucketedTable(spark, f"{state_dir}/table", STATE, key="run_id")


def start_runs_upsert(spark: SparkSession, root: str, state_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the streaming upsert; returns the running ``StreamingQuery``."""
    table = stored_runs(spark, state_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = table.touched(batch)
        both = table.read(batch_id, touched).unionByName(batch.select(*COLUMNS))
        table.write(latest_rows(both, ["run_id"]), batch_id, touched)

    stream = stream_landed(spark, root, "runs", max_files_per_trigger).select(*COLUMNS)
    writer = stream.writeStream.foreachBatch(upsert) \
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def runs_stream_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Run the upsert over everything landed so far and return the current table."""
    state_dir = state_dir or state_dir_for(spark, "runs_stream_upsert", root)
    start_runs_upsert(spark, root, state_dir).awaitTermination()
    return stored_runs(spark, state_dir).read()
