"""Comparing all rows within groups of any size, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, keys: list[str], row_id: str, weight: str, most: int) -> DataFrame:
    """Deals the rows of each group to blocks, and pairs of blocks to tasks.

    A group whose ``weight`` adds up to more than ``most`` is split into blocks by the
    hash of ``row_id``. Every two blocks of a group meet under one (``left``, ``right``),
    so each pair of rows meets in exactly one place: blocks with themselves where
    ``left`` = ``right``, else rows whose ``own`` block differs. Rows alone in their
    group meet nobody and are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")) \
        .where("_n > 1").select(*keys, F.ceil(F.col("_w") / most).cast("int").alias("_blocks"))
    return rows.join(sizes, keys) \
        .withColumn("own", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumn("left", F.least("own", "_other")).withColumn("right", F.greatest("own", "_other")) \
        .drop("_blocks", "_other")


def largest_parts(rows: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Per group with more than one ``label``: ``home``, the label of the greatest weight, and two weights.

    ``inside`` is the weight of the rows with that label, ``outside`` that of all others.
    """
    return rows.groupBy(*keys, "label").agg(F.sum(weight).alias("_w")).groupBy(*keys).agg(
        F.max(F.struct("_w", "label")).alias("_most"), F.sum("_w").alias("_all")) \
        .select(*keys, F.col("_most.label").alias("home"), F.col("_most._w").alias("inside"),
                (F.col("_all") - F.col("_most._w")).alias("outside")).where("outside > 0")


def open_blocks(rows: DataFrame, keys: list[str], row_id: str, weight: str, most: int) -> DataFrame:
    """Like :func:`pair_blocks`, if only connections count and some are known.

    Rows with the same ``label`` are connected already. In a group of more than one block, those
    with the group's largest label don't meet each other, only the rows outside it. So a large
    group that is mostly connected takes about one copy of each row, not one for each block.
    """
    count = lambda w: F.ceil(F.col(w) / most).cast("int")
    small = F.col("inside") + F.col("outside") <= most
    sizes = largest_parts(rows, keys, weight).select(
        *keys, F.when(~small, F.col("home")).alias("_home"), F.when(small, 0).otherwise(count("inside")).alias("_in"),
        F.when(small, 1).otherwise(count("outside")).alias("_out"))
    inside = F.coalesce(F.col("label") == F.col("_home"), F.lit(False))
    place = F.xxhash64(row_id)
    return rows.join(sizes, keys) \
        .withColumn("own", F.when(inside, -1 - F.pmod(place, F.greatest("_in", F.lit(1))))
                    .otherwise(F.pmod(place, "_out")).cast("int")) \
        .withColumn("_other", F.explode(F.when(inside, F.sequence(F.lit(0), F.col("_out") - 1))
                                        .otherwise(F.sequence(-F.col("_in"), F.col("_out") - 1)))) \
        .withColumn("left", F.least("own", "_other")).withColumn("right", F.greatest("own", "_other")) \
        .drop("_home", "_in", "_out", "_other", "label")


def single_blocks(rows: DataFrame, keys: list[str], row_id: str, weight: str, most: int) -> DataFrame:
    """Each row in one block of its group (``left`` = ``right`` = ``own``), and one row of the group in all.

    Rows that connect with that one need not meet those of other blocks. ``blocks`` is their number.
    """
    sizes = rows.groupBy(*keys).agg(
        F.min(F.struct(row_id, *[c for c in rows.columns if c not in (row_id, *keys)])).alias("_first"),
        F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")).where("_n > 1") \
        .select(*keys, "_first", F.ceil(F.col("_w") / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(row_id), "blocks").cast("int")
    everywhere = sizes.where("blocks > 1").select(
        *keys, "_first.*", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own")).where(F.col("own") != own)
    return rows.join(sizes.drop("_first"), keys).withColumn("own", own).unionByName(everywhere) \
        .withColumn("left", F.col("own")).withColumn("right", F.col("own"))


def compared(own: np.ndarray) -> np.ndarray:
    """Which pairs of rows meet here: all within one block, else only across the two."""
    if (own == own[0]).all():
        return ~np.eye(len(own), dtype=bool)
    return own[:, None] != own[None, :]


def roots(links: np.ndarray) -> np.ndarray:
    """For each row the first row that it reaches over links."""
    label = np.arange(len(links), dtype=np.int32)
    none = np.int32(len(links))
    while True:
        # a few rows at a time, as labels take four times the memory of links
        near = [np.where(links[i:i + 256], label, none).min(axis=1) for i in range(0, len(links), 256)]
        offered = np.minimum(label, np.concatenate(near))
        offered = offered[offered]
        if (offered == label).all():
            return label
        label = offered
