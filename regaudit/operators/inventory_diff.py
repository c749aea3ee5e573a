"""What changed in the registry inventory between two extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.sources.schemas import INVENTORY_NAMES

KEY = ["model_name", "version_number"]
COMPARED = [c for c in INVENTORY_NAMES if c not in (*KEY, "extracted_at")]
CHANGES = "array<struct<column_name: string, old_value: string, new_value: string>>"


def inventory_diff(inventory: DataFrame, old: str | None, new: str | None) -> DataFrame:
    """One row per model version that the two extractions do not hold alike.

    ``change`` is ``added``, ``removed`` or ``changed``; only the last lists the columns that
    differ, with both values as text. An extraction of None holds no rows. Both sides meet in
    one aggregation by version, so repeated rows count once and nothing is joined.
    """
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED])
    side = lambda time: F.max(F.when(F.col("extracted_at") == F.lit(time), values))
    both = inventory.where(F.col("extracted_at").isin([t for t in (old, new) if t is not None])) \
        .groupBy(*KEY).agg(side(old).alias("o"), side(new).alias("n"))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").alias("old_value"),
                                 F.col(f"n.{c}").alias("new_value")) for c in COMPARED])
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed") \
        .otherwise("changed")
    differing = F.filter(entries, lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    return both.select(*KEY, change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array())
                       .cast(CHANGES).alias("changes")) \
        .where("change != 'changed' or size(changes) > 0")
