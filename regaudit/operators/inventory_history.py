"""All extractions of the inventory as periods in which a version did not change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def inventory_history(inventory: DataFrame) -> DataFrame:
    """One row per model version and longest run of extractions that hold it unchanged.

    ``valid_from`` is the first of these extractions, ``valid_to`` the first one after them
    (null if they reach the last). The rows with ``valid_from <= t`` and ``valid_to`` null or
    after ``t`` are exactly the distinct rows of extraction ``t``. Equal rows of all extractions
    are combined before the shuffle, each with the numbers of the extractions that hold it.
    """
    columns = [c for c in inventory.columns if c != "extracted_at"]
    # One row per extraction: few, and numbered in one task.
    times = inventory.select("extracted_at").distinct() \
        .withColumn("at", F.row_number().over(Window.orderBy("extracted_at")))
    rows = inventory.join(times, "extracted_at").groupBy(*columns) \
        .agg(F.array_sort(F.collect_set("at")).alias("held"))
    first = F.filter("held", lambda at, i: ~F.get("held", i - 1).eqNullSafe(at - 1))
    last = F.filter("held", lambda at, i: ~F.get("held", i + 1).eqNullSafe(at + 1))
    periods = rows.select(*columns, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("p"))
    begin = times.select(F.col("at").alias("_first"), F.col("extracted_at").alias("valid_from"))
    after = times.select((F.col("at") - 1).alias("_last"), F.col("extracted_at").alias("valid_to"))
    return periods.withColumn("_first", F.col("p")["first"]).withColumn("_last", F.col("p")["last"]) \
        .join(begin, "_first").join(after, "_last", "left").select(*columns, "valid_from", "valid_to")
