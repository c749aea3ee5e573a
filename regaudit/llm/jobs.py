"""Runnable jobs over the corpus tables: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm.byte_bpe import round_trip
from regaudit.llm.decontaminate import contamination_report
from regaudit.llm.language_id import language_report
from regaudit.llm.licence_scan import licence_report
from regaudit.llm.line_dedup import remove_repeated_lines
from regaudit.llm.near_dedup import near_duplicate_report
from regaudit.llm.repeats import repeat_report
from regaudit.llm.sharding import assign_shards
from regaudit.llm.site_quality import judge_quality
from regaudit.llm.tables import read_table
from regaudit.llm.toxicity import toxicity_report
from regaudit.llm.vector_dedup import vector_report


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_report(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return remove_repeated_lines(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there."""
    return assign_shards(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the host, its language the path there."""
    texts = read_table(spark, root, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return judge_quality(texts, read_table(spark, root, "labels"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_report(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_report(read_table(spark, root, "documents"))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_report(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats long passages of earlier ones."""
    return repeat_report(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
