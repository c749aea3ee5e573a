"""Column helpers: entry lists as maps, version texts, JSON text, feature tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from regaudit.functions.entries import entries_map, entry_value, has_entry, last_entries, tag_map
from regaudit.functions.jsontext import numeric_map_json
from regaudit.functions.text import error_code, fold_name
from regaudit.functions.versions import is_py_int, py_int
from regaudit.sources.schemas import KEY_VALUE_LIST

ENTRIES = [
    ([("a", "1"), ("b", "2"), ("a", "3")],),
    ([],),
    (None,),
    ([(None, "x"), ("k", None)],),
]


def test_entries_map_later_wins(spark):
    df = spark.createDataFrame(ENTRIES, f"tags {KEY_VALUE_LIST.simpleString()}")
    rows = df.select(entries_map("tags").alias("m"), entry_value("tags", "a").alias("a"),
                     has_entry("tags", "k").alias("k"),
                     F.size(last_entries("tags")).alias("n")).collect()
    assert rows[0]["m"] == {"a": "3", "b": "2"} and rows[0]["a"] == "3" and rows[0]["n"] == 2
    assert rows[1]["m"] == {} and rows[2]["m"] == {} and rows[2]["a"] is None
    assert rows[3]["m"] == {"k": None} and rows[3]["k"] is True


VERSION_TEXTS = ["1", " 7 ", "+3", "-2", "1_000", "1__0", "_1", "1_", "v3", "3.0", "latest",
                 "3-rc", "", "\t12\n", "0012", "\x1c5\x1f", "١٢", "99999999999999999999"]


def python_int(text):
    try:
        return int(text)
    except ValueError:
        return None


def test_version_texts_follow_python_int(spark):
    df = spark.createDataFrame([(t,) for t in VERSION_TEXTS], "v string")
    got = {r["v"]: (r["n"], r["ok"]) for r in
           df.select("v", py_int("v").alias("n"), is_py_int("v").alias("ok")).collect()}
    for text in VERSION_TEXTS:
        expected = python_int(text)
        if text == "١٢" or (expected is not None and abs(expected) >= 2 ** 63):
            expected = None  # only ASCII digits within 64 bits are accepted
        assert got[text][0] == expected, text
        assert got[text][1] == (expected is not None), text


def test_metrics_json_keeps_bare_non_finite_tokens(spark):
    df = spark.createDataFrame([({"a": float("nan"), "b": float("inf"), "c": -float("inf"),
                                  "d": 0.5, "é\"": 1e-05},)], "m map<string,double>")
    text = df.select(numeric_map_json(F.col("m")).alias("j")).first()["j"]
    assert "NaN" in text and "Infinity" in text and '"NaN"' not in text
    parsed = json.loads(text)
    assert parsed["d"] == 0.5 and parsed["é\""] == 1e-05 and parsed["b"] == float("inf")


def test_error_code_and_fold_name(spark):
    df = spark.createDataFrame([("NOT_FOUND: x",), ("  plain  ",), ("",), (" A : b: c",)], "m string")
    codes = [r[0] for r in df.select(error_code(F.col("m"))).collect()]
    assert codes == ["NOT_FOUND", "plain", "", "A"]
    assert fold_name(" Straße ") == fold_name("STRASSE") == "strasse"
    assert fold_name("ﬁle") == fold_name("FILE")
    assert fold_name("a b") != fold_name("ab")


SPEC = b"""input_tables:
  - shop.users: {}
  - shop.unused: {}
  - not_a_mapping
  - shop.users: {}
input_columns:
  - spend: {source: feature_store, table_name: shop.users, feature_name: spend_30d, lookup_key: [user_id, day]}
  - age: {source: feature_store, table_name: shop.users, lookup_key: [country, user_id]}
  - price: {source: feature_store, table_name: shop.undeclared, lookup_key: [sku]}
  - label: {source: training_data}
"""


def test_tag_map_takes_lists_and_maps(spark):
    lists = spark.sql("select array(named_struct('key', 'a', 'value', '1'), "
                      "named_struct('key', 'b', 'value', '2'), "
                      "named_struct('key', 'a', 'value', '3')) as tags")
    maps = spark.sql("select map('a', '3', 'b', '2') as tags union all select null")
    assert lists.select(tag_map(lists)).first()[0] == {"a": "3", "b": "2"}
    assert [r[0] for r in maps.select(tag_map(maps)).collect()] == [{"a": "3", "b": "2"}, {}]
