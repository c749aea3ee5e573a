"""The table a stream maintains, split by key into buckets that batches replace one by one.

A micro-batch rewrites only the buckets that hold its keys: it reads their copies from before
the batch and writes the merged rows to a new folder. The current table is the newest copy of
every bucket. A batch that failed half-way leaves a folder without Spark's success marker,
which is never read; its replay starts from the same earlier copies and writes another folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.session import delete_folder, job_dir

# A checkpoint only fits the query shape that wrote it, so a change of sources or sinks
# takes a new default state folder instead of resuming from an incompatible one.
STATE_LAYOUT = "4"


def state_dir_for(spark: SparkSession, job: str, root: str) -> str:
    """Default state folder of a streaming job for one landing root."""
    digest = hashlib.sha1(f"{STATE_LAYOUT}:{root}".encode("utf-8")).hexdigest()[:16]
    return job_dir(spark, job, digest)


class BucketedTable:
    """A table of ``schema`` below ``folder``, in ``buckets`` parts by the hash of column ``key``.

    The number of buckets must stay the same for as long as the table exists. More of them
    make small batches cheaper; each costs at least one file.
    """

    def __init__(self, spark: SparkSession, folder: str, schema, key: str, buckets: int = 64):
        self.spark, self.folder, self.key, self.buckets = spark, folder, key, buckets
        self.empty = spark.createDataFrame([], schema)
        self.written: dict[str, tuple[int, set[int]]] = {}  # version: its batch and buckets

    def bucket_of(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str | None = None) -> set[int]:
        """The buckets to which the keys of ``rows`` belong."""
        return {r[0] for r in rows.select(self.bucket_of(key or self.key)).distinct().collect()}

    def copies(self, before: int | None = None) -> dict[int, str]:
        """The newest complete copy of each bucket, or the newest from a batch before ``before``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path(self.folder)):
            return {}
        newest = {}
        for version in sorted(s.getPath().toString() for s in files.listStatus(path(self.folder))):
            inside = {s.getPath().getName() for s in files.listStatus(path(version))}
            batch = int(version.rsplit("/", 1)[1].split("-")[0])
            if "_SUCCESS" in inside and (before is None or batch < before):
                newest.update((int(name[len("bucket="):]), f"{version}/{name}")
                              for name in inside if name.startswith("bucket="))
        return newest

    def read(self, before: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or those from before a batch; of all buckets or ``only`` of some."""
        copies = self.copies(before)
        paths = [copies[b] for b in sorted(copies if only is None else copies.keys() & set(only))]
        if not paths:
            return self.empty
        stored = self.empty.withColumn("filled", F.lit(True)).schema
        return self.spark.read.schema(stored).parquet(*paths).where("filled").drop("filled")

    def write(self, rows: DataFrame, batch: int, touched: set[int]) -> None:
        """Replaces the ``touched`` buckets, to which all of ``rows`` belong, as of ``batch``.

        Copies that this object wrote are removed once a later batch than their successor's
        has replaced them. Those of earlier processes stay.
        """
        if not touched:
            return
        # A row that isn't filled marks a bucket as replaced even if nothing is left in it.
        marks = self.spark.createDataFrame([(b, False) for b in sorted(touched)],
                                           "bucket int, filled boolean")
        path = f"{self.folder}/{batch:012d}-{uuid.uuid4().hex}"
        rows.select(*self.empty.columns, F.lit(True).alias("filled"),
                    self.bucket_of(self.key).alias("bucket")) \
            .unionByName(marks, allowMissingColumns=True).hint("rebalance", "bucket") \
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") \
            .partitionBy("bucket").parquet(path)
        self.written[path] = batch, set(touched)
        self._remove_replaced(batch)

    def _remove_replaced(self, batch: int) -> None:
        kept: set[int] = set()  # buckets with a newer copy that a replay of ``batch`` can start from
        for path, (written_in, held) in reversed(list(self.written.items())):
            if written_in == batch:
                continue
            for bucket in held & kept:
                delete_folder(self.spark, f"{path}/bucket={bucket}")
            held -= kept
            kept |= held
            if not held:
                delete_folder(self.spark, path)
                del self.written[path]
