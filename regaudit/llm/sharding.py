"""Stable assignment of keys to shards by jump consistent hashing.

A key starts in shard 0 and jumps to higher shard numbers; where it stands before
it would jump past the last shard is its shard. Jumps depend only on the key, so a
further shard takes its share of keys from all others and no other key moves. No
ring or table of shards is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
# Enough jumps for nearly every key: their number grows with the logarithm of the shards.
USUAL_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key. A null key has a shard like any other."""
    def jump(state: Column, step: Column) -> Column:
        # 31 fresh random bits for each jump of a key, above 0 and at most 1
        r = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        after = F.floor((state["next"] + 1) / r)
        return F.when(state["next"] < shards, F.struct(
            state["next"].alias("shard"), after.cast("long").alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def walk(jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(jumps)), start, jump)

    usual = walk(min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    # Every jump moves up by one shard at least, so ``shards`` jumps always suffice.
    return F.when(usual["next"] >= shards, usual["shard"]) \
        .otherwise(walk(shards)["shard"]).cast("int")


def number_rows(rows: DataFrame, group: str, order: list[str], parts: int = 256) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each ``group`` from 0 without a gap.

    Groups are numbered in ``parts`` parts, by the hash of the ``order`` columns, so no
    task sorts a whole group; the sizes of the parts, at most ``parts`` rows for each
    group, give each part its first number. Slots follow from the rows alone, except
    between rows that are equal in all ``order`` columns.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    first = sizes.select(group, "_part", (F.sum("_n").over(
        Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_first"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(first, [group, "_part"]) \
        .withColumn("slot", (F.col("_first") + F.col("_place")).cast("long")) \
        .drop("_part", "_place", "_first")


def assign_shards(texts: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, keyed by ``doc_id``.

    ``size`` is the UTF-8 length of the text plus 16 bytes for its record, and
    ``text_crc32`` its checksum; a null text counts as empty. ``grown_shard`` is the
    shard the document would have with one shard more. Repeated rows each get a slot.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = texts.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 16).cast("long").alias("size"),
        F.crc32(body).cast("long").alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return number_rows(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
