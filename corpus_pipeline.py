"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before kept, and
the folder of the other corpus tables. All but the last return the columns of
``documents``; each result is written as Parquet and read back as the next one's input.
Every row is a document of its own, also where ids are missing or repeated. Further columns,
whatever their names, pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm.byte_bpe import encode
from regaudit.llm.decontaminate import drop_contaminated
from regaudit.llm.language_id import UNKNOWN, identify, learn_languages
from regaudit.llm.line_dedup import remove_repeated_lines
from regaudit.llm.near_dedup import link_texts
from regaudit.llm.tables import read_table
from regaudit.session import saved

LEAST_SURE = 0.5  # a language less probable than this is no decision


def whole(docs: DataFrame) -> Column:
    """All columns of a document as one, so that no name clashes with those of the operators."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the ``changed`` ones in place of their own."""
    return rows.select(*[(changed[c] if c in changed else F.col("document")[c]).alias(c) for c in docs.columns])


def with_keys(docs: DataFrame) -> DataFrame:
    """Each document with ``key``, unlike in any two rows: the id, missing ones last, and the row's number.

    The rows are stored with it, so that all sides of a join see the same keys.
    """
    return saved(docs.select(whole(docs), F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.monotonically_increasing_id().alias("row")).alias("key")), "corpus")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: no letters, or no language is probable.

    If no document has both a text and a lang, no language can be learned; then every
    document with a letter stays.
    """
    # The sample is chosen by id; this one is never null and tells repeated ids apart.
    learned = learn_languages(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")))
    if learned is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    packed = docs.select(whole(docs.drop("text")), "text")  # texts travel once
    return restored(identify(packed, learned, ["document", "text"]).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)), docs, text=F.col("text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of three lines and more that an earlier document holds.

    A document goes if nothing but blank lines is left of it.
    """
    keyed = with_keys(docs).select(F.col("key").alias("doc_id"), "document.text",
                                   F.col("document").dropFields("text").alias("document"))
    left = remove_repeated_lines(keyed, keep=["document"]).where("n_removed = 0 or trim(text) != ''")
    return restored(left, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    keyed = with_keys(docs).withColumn("row", F.col("key.row"))
    groups = link_texts(keyed.select(F.col("row").alias("doc_id"), "document.text")) \
        .select(F.col("doc_id").alias("row"), "component_id")
    kept = keyed.select("row", "key").join(groups, "row").groupBy("component_id") \
        .agg(F.min("key").alias("first")).select(F.col("first.row").alias("row"))
    return restored(keyed.join(kept, "row", "left_semi"), docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item, or little but a short one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    return encode(docs, offsets=False, verify=True).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; intermediate results are in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
