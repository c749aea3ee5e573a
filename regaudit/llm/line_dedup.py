"""Removal of repeated passages of lines.

Every three consecutive lines of a text form a window. The first occurrence of a
window in the corpus, by ``doc_id`` and then by line, stays. Lines covered by any
later occurrence are removed, except for those that the first one holds too. Windows are judged on the input, so removals do not
depend on each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def line_windows(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text_id, line, h1, h2): a 96-bit hash of each window of ``size`` lines.

    Windows without any visible character are left out: blank lines are layout,
    not content.
    """
    lines = texts.select("doc_id", "text_id", F.split("text", "\n").alias("lines")) \
        .where(F.size("lines") >= size)
    windows = lines.select("doc_id", "text_id", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("lines") - (size - 1)),
        lambda i: F.slice("lines", i, size))).alias("line", "window"))
    return windows.where(F.exists("window", lambda x: F.trim(x) != "")).select(
        "doc_id", "text_id", "line", F.xxhash64("window").alias("h1"), F.hash("window").alias("h2"))


def repeated_lines(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text_id, covered): the lines, from 0, that later occurrences of a window cover."""
    windows = line_windows(texts, size)
    place = F.struct("doc_id", "text_id", "line")
    # A window that many texts share is combined before the shuffle; the join back
    # has one row on this side for each repeated window.
    first = windows.groupBy("h1", "h2").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    later = windows.join(first, ["h1", "h2"]).where(place > F.col("first"))
    # a later occurrence that overlaps the first one begins behind it
    same_text = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_id") == F.col("text_id"))
    begin = F.when(same_text, F.greatest("line", F.col("first.line") + size)).otherwise(F.col("line"))
    return later.groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct(begin.alias("a"), (F.col("line") + (size - 1)).alias("b"))).alias("spans")) \
        .select("doc_id", "text_id", F.array_distinct(F.flatten(F.transform(
            "spans", lambda s: F.sequence(s["a"], s["b"])))).alias("covered"))


def remove_repeated_lines(texts: DataFrame, size: int = WINDOW, keep: Sequence[str] = ()) -> DataFrame:
    """Texts without the repeated passages.

    Returns ``doc_id``, ``text`` (what is left), ``n_lines``, ``n_removed`` and the columns
    ``keep`` as they are. Null
    texts stay null with 0 lines; texts of fewer than ``size`` lines stay as they
    are. Rows with a null ``doc_id`` are returned unchanged, and they do not count
    as occurrences. Rows that repeat a ``doc_id`` are texts of their own, in no particular
    order; rows equal in both columns keep the same lines.
    """
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text", *keep)
    covered = repeated_lines(texts.where(F.col("doc_id").isNotNull()), size)
    joined = texts.join(covered, ["doc_id", "text_id"], "left") \
        .withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    return joined.select(
        "doc_id",
        F.when(F.col("covered").isNull() | F.col("text").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_intersect("covered", F.sequence(F.lit(0), F.size("lines") - 1))),
                   F.lit(0)).cast("long").alias("n_removed"), *keep)
