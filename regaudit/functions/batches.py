"""Python functions of one value as column functions, with bounded memory in Python."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Ship this module's functions with each UDF by value, so executors run them
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE = 256  # results held as Python objects at once


def each_value(parse: Callable, result: T.DataType) -> Callable:
    """A column function that applies ``parse`` to every value of a column.

    Spark sends thousands of rows at a time. A nested result takes many times more memory as
    Python objects than as Arrow data, so only ``SLICE`` of them wait to be converted. A map
    is returned as a list of pairs.
    """
    kind = to_arrow_type(result)

    def parsed(values: pa.Array) -> pa.Array:
        parts = [pa.array([parse(v.as_py()) for v in values[at:at + SLICE]], kind)
                 for at in range(0, len(values), SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(parsed, result)
