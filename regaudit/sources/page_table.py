"""Landed listing pages, kept as the documents the server sent, as model and version rows.

A page counts only as a whole: if its document is cut off or has another shape, the page is
set aside with its body, so that no entry is lost without a sign.
"""

from __future__ import annotations

import json
import sys
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.functions.batches import each_value
from regaudit.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS = ["name", "version", "status", "description", "source", "run_id", "run_link",
         "current_stage"]
TIMES = ["creation_timestamp", "last_updated_timestamp"]
VERSION_ONLY = ["version", "status", "source", "run_id", "run_link", "current_stage", "aliases"]
ENTRY = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXTS] + [T.StructField(c, T.LongType()) for c in TIMES]
    + [T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
       T.StructField("aliases", T.ArrayType(T.StringType()))])
COLUMNS = ["entity", "listing_id", "list_pos", "name", "version", "status", "description", "source",
           "run_id", "run_link", "creation_timestamp", "last_updated_timestamp", "current_stage",
           "tags", "aliases", "fetched_at"]


def _text(value) -> str | None:
    """A text value; half of a surrogate pair, which has no UTF-8 form, becomes U+FFFD."""
    if isinstance(value, str):
        return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return None


def _whole(value) -> int | None:
    fits = type(value) is int and -(1 << 63) <= value < 1 << 63
    return value if fits else None


def _tags(value) -> dict:
    """Tags sent as an object or as a list of key/value objects; anything else has none."""
    if isinstance(value, list):
        if not all(isinstance(tag, dict) and isinstance(tag.get("key"), str) for tag in value):
            return {}
        value = {tag["key"]: tag.get("value") for tag in value}
    return {_text(k): _text(v) for k, v in value.items()} if isinstance(value, dict) else {}


def _entry(sent: dict) -> dict:
    row = {c: _text(sent.get(c)) for c in TEXTS} | {c: _whole(sent.get(c)) for c in TIMES}
    if type(sent.get("version")) is int:
        row["version"] = str(sent["version"])
    names = sent.get("aliases")
    listed = isinstance(names, list) and all(isinstance(a, str) for a in names)
    return row | {"tags": _tags(sent.get("tags")),
                  "aliases": [_text(a) for a in names] if listed else None}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _number(digits: str):
    """A whole number; one too long for any field, and for Python's own limit, is no integer."""
    return int(digits) if len(digits) < 100 else float("inf")


def read_page(body: str | None) -> dict | None:
    """The entries of one page and whether it names a next one; None if it is unreadable."""
    try:
        page = json.loads(body or "", parse_constant=_no_constant, parse_int=_number)
        lists = [page.get(key) for key in ("registered_models", "model_versions")]
        lists = [[] if entries is None else entries for entries in lists]
        if not all(isinstance(entries, list) and all(isinstance(e["name"], str) for e in entries)
                   for entries in lists):
            return None
        return {"model": [_entry(e) for e in lists[0]], "version": [_entry(e) for e in lists[1]],
                "more": page.get("next_page_token") not in (None, "")}
    except (ValueError, AttributeError, TypeError, KeyError, IndexError, RecursionError):
        return None


def _paired_page(body: str | None) -> dict | None:
    """The page of :func:`read_page` with the tags of each entry as a list of pairs."""
    page = read_page(body)
    for entry in chain(page["model"], page["version"]) if page else ():
        entry["tags"] = list(entry["tags"].items())
    return page


page_udf = each_value(_paired_page, T.StructType([
    T.StructField("model", T.ArrayType(ENTRY)), T.StructField("version", T.ArrayType(ENTRY)),
    T.StructField("more", T.BooleanType())]))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each distinct page with its entries in ``read`` (NULL: unreadable), parsed once."""
    ensure_checkpoint_dir(pages.sparkSession)
    return pages.select("listing_id", "page", "model_name", "body", "fetched_at").distinct() \
        .withColumn("read", page_udf("body")).checkpoint()


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """The pages that could not be read, with their bodies."""
    return parsed.where("read is null").select("listing_id", "page", "body")


def listed_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of the readable pages, numbered from 0 within its listing.

    Only the lengths of the pages are ordered per listing; the entries themselves stay where
    their page is, so that one very long listing is no burden for a single task.
    """
    one = parsed.where("read is not null").select(
        "listing_id", "page", "fetched_at", F.xxhash64("body").alias("body_id"),
        F.explode(F.create_map(F.lit("model"), "read.model", F.lit("version"), "read.version"))
        .alias("entity", "entries")).where("size(entries) > 0")
    key = ["entity", "listing_id", "page", "fetched_at", "body_id"]
    lengths = one.select(*[F.col(c).alias(f"_{c}") for c in key], F.size("entries").alias("n")) \
        .selectExpr(*[f"_{c}" for c in key],
                    "sum(n) over (partition by _entity, _listing_id order by _page, _fetched_at, "
                    "_body_id rows unbounded preceding) - n as start")
    rows = one.join(lengths, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]).select(
        "entity", "listing_id", "fetched_at", "start", F.posexplode("entries").alias("at", "e"))
    version = F.col("entity") == "version"
    field = lambda c: F.when(version, F.col(f"e.{c}")) if c in VERSION_ONLY else F.col(f"e.{c}")
    own = {"entity", "listing_id", "list_pos", "fetched_at"}
    return rows.withColumn("list_pos", F.col("start") + F.col("at")).select(
        *[F.col(c) if c in own else field(c).alias(c) for c in COLUMNS])
