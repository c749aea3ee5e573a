"""Documents are parsed with memory that doesn't follow the size of a batch."""

import tracemalloc

import pyarrow as pa
import pytest
from regaudit.sources.page_table import page_udf

SPEC = b"""input_tables: [{sales.daily: {}}]
input_columns:
""" + b"".join(b"- c%d: {source: feature_store, table_name: sales.daily, lookup_key: [id]}\n" % i for i in range(5))
DESCRIPTOR = b"flavors: {" + b", ".join(b"f%d: {}" % i for i in range(20)) + b"}"
HISTORY = '[{"flavors": {' + ", ".join(f'"f{i}": {{}}' for i in range(20)) + "}}]"
PAGE = '{"model_versions": [' + ", ".join(f'{{"name": "m", "version": "{i}", "tags": {{"a": "b"}}}}' for i in range(5)) + "]}"


def most_python_memory(parse, value, rows: int) -> int:
    batch = pa.array([value] * rows)
    tracemalloc.start()
    parse.func(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


@pytest.mark.parametrize("parse, value", [
    pytest.param(page_udf, PAGE, id="listing pages"),
])
def test_larger_batches_take_no_more_python_objects(parse, value):
    assert most_python_memory(parse, value, 2400) < 2 * most_python_memory(parse, value, 300)
