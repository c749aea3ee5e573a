"""JSON text for inventory columns, built with Spark's own writers.

Maps and arrays stay typed through the plan and become JSON text only in the
final projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_string(text: Column) -> Column:
    """A JSON string literal for ``text`` (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def json_number(value: Column) -> Column:
    """A JSON number for a double; non-finite values as bare NaN/Infinity tokens."""
    return (F.when(F.isnan(value), F.lit("NaN"))
            .when(value == F.lit(float("inf")), F.lit("Infinity"))
            .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(value.isNull(), F.lit("null"))
            .otherwise(F.regexp_extract(F.to_json(F.array(value)), r"^\[(.*)\]$", 1)))


def numeric_map_json(m: Column) -> Column:
    """JSON object text of a string-to-double map, keys sorted.

    Spark's writer quotes non-finite doubles; metric values keep the bare
    ``NaN``, ``Infinity`` and ``-Infinity`` tokens a Python JSON writer emits.
    """
    entries = F.array_sort(F.map_entries(m))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(json_string(e["key"]), F.lit(":"),
                                                json_number(e["value"]))), ",")
    return F.when(m.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def map_json(m: Column) -> Column:
    """JSON object text of a map; an empty map gives ``{}``."""
    return F.to_json(m)


def array_json(a: Column) -> Column:
    """JSON array text of a string array, NULL for a NULL array."""
    return F.when(a.isNotNull(), F.to_json(a))
