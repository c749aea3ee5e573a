"""What landed listings say about the registry, and whether they say all of it.

An entry that a listing lacks was deleted only if the listing is complete. Pages can be lost,
damaged or never asked for, so each listing is judged as a whole before stored versions
follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.operators.current import current_versions
from regaudit.sources.page_table import listed_entries

SYNCED = ["list_pos", "status", "description", "source", "run_id", "run_link", "creation_timestamp",
          "last_updated_timestamp", "current_stage", "tags", "aliases", "fetched_at"]


def listing_states(parsed: DataFrame) -> DataFrame:
    """One row per listing of the parsed pages: its model, its gaps and when it last landed.

    ``missing_pages`` counts the numbers from 1 to the highest page without a row,
    ``open_end`` tells that the highest page names a next one, ``complete`` that nothing lacks.
    """
    readable = F.col("read").isNotNull()
    states = parsed.groupBy("listing_id").agg(
        F.min(F.struct("page", "model_name")).alias("_first"),
        F.count(F.lit(1)).alias("pages_landed"),
        (F.greatest(F.max("page"), F.lit(0)) - F.count_if(F.col("page") >= 1)).alias("missing_pages"),
        F.count_if(~readable).alias("unreadable_pages"),
        F.max(F.struct("page", F.coalesce("read.more", F.lit(False)).alias("more"))).alias("_last"),
        F.max("fetched_at").alias("landed_at"))
    open_end = F.col("_last.more")
    return states.select(
        "listing_id", F.col("_first.model_name").alias("model_name"), "pages_landed", "missing_pages",
        "unreadable_pages", open_end.alias("open_end"), "landed_at",
        ((F.col("missing_pages") == 0) & (F.col("unreadable_pages") == 0) & ~open_end).alias("complete"))


def incomplete_listings(parsed: DataFrame) -> DataFrame:
    """Listings with missing or unreadable pages, or that stop before their end."""
    return listing_states(parsed).where(~F.col("complete")).drop("complete", "landed_at")


def applied_listings(parsed: DataFrame) -> DataFrame:
    """(name, listing_id, landed_at): each model's latest complete version listing."""
    # of listings that landed at the same time the one with the smallest id applies
    order = F.struct((-F.unix_micros("landed_at")).alias("age"), "listing_id", "landed_at")
    return listing_states(parsed).where("complete and model_name is not null") \
        .groupBy(F.col("model_name").alias("name")).agg(F.min(order).alias("first")) \
        .select("name", "first.listing_id", "first.landed_at")


def listing_sync(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored and listed model versions in one, with what a listing does to each of them.

    ``action`` is ``inserted`` (only listed), ``updated`` (stored and listed), ``deleted``
    (stored, but the model's complete listing lacks it) or ``kept``: the model has no complete
    listing, or the stored row landed after it. Inserted and updated rows hold the listed
    values, the others the stored ones.
    """
    applied = applied_listings(parsed)
    entries = listed_entries(parsed).where("entity = 'version' and version is not null")
    listed = entries.join(applied.select("name", "listing_id"), ["name", "listing_id"], "left_semi")
    row = F.struct(*[F.coalesce(c, F.array().cast("array<string>")).alias(c) if c == "aliases" else F.col(c)
                     for c in SYNCED])
    listed = listed.groupBy("name", "version").agg(F.max_by(row, "list_pos").alias("new"))
    stored = current_versions(versions).select("name", "version", row.alias("old"))
    both = stored.join(listed, ["name", "version"], "full").join(
        applied.select("name", "landed_at"), "name", "left")
    follows = F.col("landed_at").isNotNull() & (F.col("old.fetched_at") <= F.col("landed_at"))
    action = F.when(F.col("old").isNull(), "inserted").when(~follows, "kept") \
        .when(F.col("new").isNotNull(), "updated").otherwise("deleted")
    both = both.withColumn("action", action).withColumn(
        "row", F.when(F.col("action").isin("inserted", "updated"), F.col("new")).otherwise(F.col("old")))
    return both.select("name", "version", "action", *[f"row.{c}" for c in SYNCED])


def as_landed(rows: DataFrame) -> DataFrame:
    """The same rows with tags as a list of keys and values, as landed tables hold them."""
    return rows.withColumn("tags", F.map_entries("tags"))
