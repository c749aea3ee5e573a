"""Artifact files read straight from a run-artifact tree.

Artifacts stored as ``<root>/<run_id>/<path>`` (for example
``<root>/0123.../model/MLmodel``) are read with Spark's ``binaryFile``
source: the listing and the reads are distributed, only the two lineage file
names are listed, and the result has the ``artifacts`` table's shape, so every
lineage job can run on it directly. ``fetched_at`` is the file's modification
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.functions.documents import DESCRIPTOR_PATH, FEATURE_SPEC_PATH
from regaudit.sources.schemas import ARTIFACTS

LINEAGE_FILE_NAMES = "{MLmodel,feature_spec.yaml}"


def read_artifact_tree(spark: SparkSession, root: str) -> DataFrame:
    """Descriptor and feature-spec files below ``root`` as ``artifacts`` rows.

    File scans split files into byte ranges, so zero-length files produce no
    row; they are recovered from the scan's own file listing (which Spark
    builds anyway to plan the scan) and given empty content, because an empty
    descriptor is a finding of its own.
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile") \
        .option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", LINEAGE_FILE_NAMES) \
        .load(base)
    pattern = r"/([^/]+)/(model/MLmodel|model/data/feature_store/feature_spec\.yaml)$"

    def keyed(df):
        return df.select(F.regexp_extract("path", pattern, 1).alias("run_id"),
                         F.regexp_extract("path", pattern, 2).alias("rel"), *df.columns[1:])

    read = keyed(files.select("path", "content",
                              F.col("modificationTime").alias("fetched_at")))
    listed = keyed(spark.createDataFrame([(p,) for p in files.inputFiles()], "path string"))
    empty = listed.join(read, ["run_id", "rel"], "left_anti").select(
        "run_id", "rel", F.lit(b"").cast("binary").alias("content"),
        F.current_timestamp().alias("fetched_at"))
    out = read.unionByName(empty).withColumnRenamed("rel", "path") \
        .where(F.col("path").isin(DESCRIPTOR_PATH, FEATURE_SPEC_PATH))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ARTIFACTS.fields])
