"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 31


def class_sample(rows: DataFrame, kind: str, most: int) -> DataFrame:
    """About ``most`` rows of each class in ``kind``, or all rows of a smaller class.

    Rows are chosen by a hash of ``doc_id``, by a limit that follows from the number of
    different ids in the class. So each row is judged where it is, and nothing but the
    sample moves. An id that repeats within a class counts once. Rows without a class are
    left out. There must be few classes; their sizes go to every task.
    """
    sizes = rows.groupBy(kind).agg(F.approx_count_distinct("doc_id", 0.02).alias("_ids"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(SPREAD)).cast("double")
    return rows.join(F.broadcast(sizes), kind) \
        .where(place * F.col("_ids") <= F.lit(float(most) * SPREAD)) \
        .select(rows.columns).dropDuplicates(["doc_id", kind])
