"""Session settings the jobs are designed for, and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting and partition coalescing, Arrow for pandas UDFs, no web UI. The
# small coalescing floor keeps CPU-heavy stages (parsing, JSON building) spread
# over all cores even when their shuffled input is small; for large shuffles
# the target size (total / parallelism) is far above it and nothing changes.
# Checkpoints written to cut lineage are removed once no DataFrame uses them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "regaudit", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that persist state, cut lineage or write side tables place their
    output below it. The folder must be visible to every executor, so it is
    never a machine-local temporary path chosen by the library.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            value = current
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder for one job's outputs."""
    return "/".join([shared_dir(spark), "regaudit", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below :func:`job_dir` for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def saved(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once to a new folder in shared storage and read back.

    Cuts the plan like a checkpoint, survives lost executors, and gives later joins
    the true size of the rows. The files stay until :func:`discard` or the owner of the
    checkpoint folder removes them.
    """
    path = fresh_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back.saved_at = path
    return back


def discard(df: DataFrame) -> None:
    """Removes the files of a DataFrame that :func:`saved` returned; it can't be read again."""
    delete_folder(df.sparkSession, df.saved_at)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the caller made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``SparkContext.setCheckpointDir`` agree with ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be shown or compared."""
    return uri[len("file:"):] if uri.startswith("file:") else uri


__all__ = ["RECOMMENDED_CONF", "build_session", "shared_dir", "job_dir", "fresh_dir",
           "saved", "discard", "delete_folder", "folder_exists",
           "ensure_checkpoint_dir", "local_path"]
