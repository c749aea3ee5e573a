"""Helpers that compare a Spark job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np

LANDED = ["registered_models", "model_versions", "runs", "experiments", "artifacts",
          "fetch_errors", "listing_pages", "inventory"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    """A hashable, order-free form of one cell."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if math.isfinite(v) else v
    if isinstance(v, (np.floating,)):
        return norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and all(
                isinstance(i, tuple) and len(i) == 2 for i in items):
            return tuple(sorted((norm(k), norm(x)) for k, x in items))
        return tuple(norm(x) for x in items)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) is False and hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(records) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(norm(x) for x in rec)] += 1
    return out


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare as multisets over the SQL's columns; returns (ok, detail)."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"missing columns {missing}"
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    e, g = rows_of(expected), rows_of(got)
    if e == g:
        return True, f"{sum(e.values())} rows"
    only_e, only_g = e - g, g - e
    return False, (f"expected {sum(e.values())} rows, got {sum(g.values())}; "
                   f"missing e.g. {list(only_e)[:2]}; extra e.g. {list(only_g)[:2]}")
