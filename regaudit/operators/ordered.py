"""Order statistics within groups that stay balanced when one group is huge.

A window partitioned by a group key sends the whole group to one task. Here a
group's rows are instead spread by a range-partitioned sort over (group,
order), so a group holding a third of all rows spans many partitions. Rows are
numbered in sorted order by ``monotonically_increasing_id`` (partition index in
the high bits, position in the low bits); per-partition row counts of each
group, at most one per partition and group, give each partition's offset
within the group, and rank = offset + position within the partition.

"Previous row" and "k-th smallest" then become joins on (group, rank), a key
that is never hot. The numbered rows are checkpointed once, so every later
use sees the same partitioning and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.session import ensure_checkpoint_dir

_ID_BITS = 33


def rank_within_groups(df: DataFrame, group: list[str], order: list[str],
                       partitions: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank_col`` numbering rows by ``order`` within ``group``
    (ties get distinct consecutive ranks)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.repartitionByRange(n, *group, *order) \
        .sortWithinPartitions(*group, *order) \
        .withColumn("_row_id", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", _ID_BITS))
    # Range bounds come from sampling and row ids from arrival order, so two
    # computations of ``numbered`` could disagree; it is written once and both
    # the counts and the ranks read that copy.
    ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_row_id").alias("_first_id"))
    before = Window.partitionBy(*group).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    ranked = numbered.join(offsets.drop("_cnt"), ["_part", *group])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint")) \
        .drop("_row_id", "_part", "_first_id", "_offset")


def previous_in_group(df: DataFrame, group: list[str], order: str,
                      carry: dict[str, str]) -> DataFrame:
    """Adds, per row, columns of the row just before it in ``order`` within its
    group: ``carry`` maps a source column to its output name (NULL for the
    group's first row)."""
    ranked = rank_within_groups(df, group, [order], rank_col="_rank")
    prev = ranked.select(*group, (F.col("_rank") + 1).alias("_rank"),
                         *[F.col(src).alias(dst) for src, dst in carry.items()])
    return ranked.join(prev, [*group, "_rank"], "left").drop("_rank")


def median_by_group(df: DataFrame, group: list[str], value: str,
                    out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count), NULL values ignored; one row per group with a value."""
    present = df.where(F.col(value).isNotNull()).select(*group, value)
    ranked = rank_within_groups(present, group, [value], rank_col="_rank")
    counts = present.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    middle_ranks = F.array_distinct(F.array(
        F.floor((F.col("_n") + 1) / 2).cast("bigint"),
        (F.floor(F.col("_n") / 2) + 1).cast("bigint")))
    targets = counts.select(*group, F.explode(middle_ranks).alias("_rank"))
    middle = ranked.join(targets, [*group, "_rank"])
    return middle.groupBy(*group).agg(F.avg(F.col(value).cast("double")).alias(out))
