"""Version texts: which ones read as integers, and their values.

The registry stores versions as text and the inventory converts them the way
Python's ``int()`` does: surrounding white space and a sign are allowed, and
single underscores may separate ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's int() skips around the digits.
INT_SPACE = (r"[\t\n\x0b\x0c\r \x85\xa0\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Characters Python's str.strip() removes: the above plus the separators \x1c-\x1f.
PY_SPACE = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
PY_INT_PATTERN = rf"^{INT_SPACE}*[+-]?[0-9]+(_[0-9]+)*{INT_SPACE}*$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_int(version) -> Column:
    """The integer value of a version text, NULL when it is not an integer.

    Values outside the 64-bit range are treated as not readable.
    """
    v = _as_col(version)
    digits = F.regexp_replace(v, rf"{INT_SPACE}|_", "")
    return F.when(v.rlike(PY_INT_PATTERN), digits.try_cast("bigint"))


def is_py_int(version) -> Column:
    """True when the text reads as a Python integer (NULL text gives false)."""
    return F.coalesce(py_int(version).isNotNull(), F.lit(False))
