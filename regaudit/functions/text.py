"""Text helpers: Python's ``repr`` for error messages, Unicode name folding,
and error codes of lookup failures."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.functions.versions import PY_SPACE


# Ship this module's functions with each UDF by value, so executors run them
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _repr_batch(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else repr(t))


# Python's repr() of a string, as quoted in int() conversion errors.
py_repr = F.pandas_udf(_repr_batch, T.StringType())


def fold_name(name):
    """Name key that ignores case, compatibility forms and edge white space."""
    if name is None:
        return None
    return unicodedata.normalize(
        "NFKC", unicodedata.normalize("NFKC", name.strip()).casefold())


def _fold_batch(text: pd.Series) -> pd.Series:
    return text.map(fold_name)


# Unicode-aware name folding: strip, NFKC, full case folding, NFKC.
folded_name = F.pandas_udf(_fold_batch, T.StringType())


def _casefold_batch(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else t.casefold())


# Full Unicode case folding only.
casefolded = F.pandas_udf(_casefold_batch, T.StringType())


def strip_space(text: Column) -> Column:
    """``str.strip()``: remove leading and trailing white space."""
    return F.regexp_replace(text, rf"^{PY_SPACE}+|{PY_SPACE}+$", "")


def error_code(message: Column) -> Column:
    """The text before the first ':' of a failure message, white space stripped."""
    return strip_space(F.substring_index(message, ":", 1))


def first_code_points(text: Column, n: int = 200) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(text, 1, n)


def utc_date(epoch_ms) -> Column:
    """The UTC calendar date of an epoch-milliseconds time, whatever the
    session time zone (pure day arithmetic, no time-zone conversion)."""
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))
