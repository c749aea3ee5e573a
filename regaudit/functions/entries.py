"""Key/value entry lists (tags, params, metrics) as maps and lookups.

The registry returns tags, params and metrics as lists of entries. A key may
repeat; the later entry wins, as when the list is loaded into a dictionary.
Everything here is a built-in column expression evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_col(entries) -> Column:
    return F.col(entries) if isinstance(entries, str) else entries


def last_entries(entries) -> Column:
    """The entries whose key does not occur again later in the list.

    NULL keys are dropped (a map cannot hold them) and a NULL list gives an
    empty list. List order is kept.
    """
    arr = F.filter(F.coalesce(_as_col(entries), F.array()), lambda e: e["key"].isNotNull())
    # Sorted by key and place, an entry is the last of its key if the next has another one.
    by_key = F.sort_array(F.transform(
        arr, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"), e.alias("entry"))))
    pairs = F.zip_with(by_key, F.slice(by_key, 2, F.size(by_key)), lambda e, after: F.struct(
        e["at"].alias("at"), e["entry"].alias("entry"),
        (~e["key"].eqNullSafe(after["key"])).alias("last")))
    kept = F.sort_array(F.filter(pairs, lambda e: e["last"]))
    return F.transform(kept, lambda e: e["entry"])


def entries_map(entries, value_field: str = "value") -> Column:
    """Entry list to a map, the later entry winning for a repeated key."""
    kept = last_entries(entries)
    return F.map_from_entries(
        F.transform(kept, lambda e: F.struct(e["key"].alias("key"),
                                             e[value_field].alias("value"))))


def tag_map(df: DataFrame, column: str = "tags") -> Column:
    """A tag column of ``df`` as a map, whether it holds entry lists or maps already."""
    if isinstance(df.schema[column].dataType, T.MapType):
        return F.coalesce(F.col(column), F.create_map().cast(df.schema[column].dataType))
    return entries_map(column)


def entry_value(entries, key: str, value_field: str = "value") -> Column:
    """Value of the last entry with ``key``; NULL when the key is absent."""
    hits = F.filter(F.coalesce(_as_col(entries), F.array()), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))[value_field]


def has_entry(entries, key: str) -> Column:
    """Whether the list holds an entry with ``key`` (never NULL)."""
    return F.exists(F.coalesce(_as_col(entries), F.array()), lambda e: e["key"] == F.lit(key))

