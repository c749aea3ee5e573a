"""Parse model descriptor files as they land.

Each arriving ``model/MLmodel`` file is parsed once, in the micro-batch that
brings it, and the parsed row is written to a parquet sink whose commit log
makes the output exactly once across restarts. Malformed or empty files give
a row with ``readable`` false instead of stopping the stream. The current
view keeps one row per run: the parse of its most recently landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.functions.documents import DESCRIPTOR_PATH, descriptor_udf
from regaudit.operators.current import latest_rows
from regaudit.sources.landing import stream_landed
from regaudit.streaming.state import state_dir_for

COLUMNS = ["run_id", "readable", "signature_inputs", "signature_outputs", "flavors",
           "loader_module"]


def start_artifact_parse(spark: SparkSession, root: str, state_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the streaming parse; returns the running ``StreamingQuery``."""
    files = stream_landed(spark, root, "artifacts", max_files_per_trigger) \
        .where(F.col("path") == F.lit(DESCRIPTOR_PATH)) \
        .select("run_id", "fetched_at", descriptor_udf("content").alias("d"))
    parsed = files.select("run_id", "fetched_at", "d.readable", "d.signature_inputs",
                          "d.signature_outputs", "d.flavors", "d.loader_module")
    writer = parsed.writeStream.format("parquet") \
        .option("path", f"{state_dir}/parsed") \
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def parsed_descriptors_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per run from the sink: its latest landed descriptor's parse."""
    sink = spark.read.parquet(f"{state_dir}/parsed")
    return latest_rows(sink, ["run_id"]).select(*COLUMNS)


def artifact_stream_parse(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Parse every descriptor landed so far and return the per-run result."""
    state_dir = state_dir or state_dir_for(spark, "artifact_stream_parse", root)
    start_artifact_parse(spark, root, state_dir).awaitTermination()
    return parsed_descriptors_view(spark, state_dir)
