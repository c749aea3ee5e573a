"""Listing pages landed as JSON documents, read back as landed tables.

A registry lists models and versions in pages. Landing each page as one JSON
document keeps the raw response; these readers turn a folder of pages into
the ``registered_models`` and ``model_versions`` shape. Every page counts (no
page loop is needed: all landed pages are read in parallel), nothing is
deduplicated (overlapping pages repeat rows, as a live listing does), and a
version's ``list_pos`` is its position in its page plus the page offset.

Page layout, one JSON object per line or file:

* model pages: ``{"page": n, "registered_models": [...], "next_page_token": ...}``
* version pages: ``{"page": n, "model_versions": [...], "next_page_token": ...}``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.sources.schemas import MODEL_VERSIONS, REGISTERED_MODELS



def _entry_schema(table: T.StructType) -> T.StructType:
    drop = {"fetched_at", "list_pos"}
    return T.StructType([f for f in table.fields if f.name not in drop])


MODEL_PAGE = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("registered_models", T.ArrayType(_entry_schema(REGISTERED_MODELS))),
    T.StructField("next_page_token", T.StringType()),
])
VERSION_PAGE = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("model_versions", T.ArrayType(_entry_schema(MODEL_VERSIONS))),
    T.StructField("next_page_token", T.StringType()),
])

# A page that can't be read stops the job: its entries would be missing without a sign.
JSON_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


def read_model_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed model-listing pages as ``registered_models`` rows."""
    pages = spark.read.schema(MODEL_PAGE).options(**JSON_OPTIONS).json(path)
    rows = pages.select("fetched_at", F.inline("registered_models"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTERED_MODELS.fields])


def read_version_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed version-listing pages as ``model_versions`` rows.

    ``list_pos`` orders a model's versions as listed, whatever the length of its pages:
    the page is in the upper 32 bits, the position within the page in the lower ones.
    """
    pages = spark.read.schema(VERSION_PAGE).options(**JSON_OPTIONS).json(path)
    rows = pages.select("page", "fetched_at",
                        F.posexplode("model_versions").alias("pos", "v")) \
        .select("*", "v.*").drop("v")
    rows = rows.withColumn("list_pos", F.shiftleft("page", 32) + F.col("pos"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_VERSIONS.fields])

