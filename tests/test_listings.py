"""Landed listings, what stored versions take over from them, and the extraction built on both.

All pages, names and files are made up for these tests.
"""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from regaudit.operators import inventory_history, listings, version_files
from regaudit.plans import inventory_jobs, registry_jobs
from regaudit.sources.page_table import parsed_pages
from regaudit.sources.schemas import LANDED, LISTING_PAGES

DAY = lambda d: datetime(2026, 1, d, tzinfo=timezone.utc)


def page(listing, number, model, versions, more=None, day=5, models=None):
    body = {"model_versions": [{"name": model, "version": v, "status": s} for v, s in versions]} \
        if models is None else {"registered_models": [{"name": m} for m in models]}
    return listing, number, model if models is None else None, json.dumps(body | {"next_page_token": more}), DAY(day)


def table(spark, name, rows):
    fields = LANDED[name].fields
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], LANDED[name])


def stored(name, version, day=1, **other):
    return {"name": name, "version": version, "list_pos": 0, "status": "STORED", "creation_timestamp": 1,
            "fetched_at": DAY(day)} | other


def test_incomplete_listings(spark):
    pages = [page("complete", 1, "a", [("1", "R")], "t"), page("complete", 2, "a", [], ""),
             page("empty", 1, "b", []), page("gap", 1, "c", [("1", "R")], "t"), page("gap", 4, "c", []),
             page("open", 1, "d", [("1", "R")], "t"), page("open", 1, "d", [("1", "R")], "t"),
             page("models", 2, None, [], models=["a"]),
             ("broken", 1, "e", '{"model_versions": [{"na', DAY(5)),
             ("long", 1, "f", '{"model_versions": [], "other": ' + "7" * 5000 + "}", DAY(5))]
    found = listings.incomplete_listings(parsed_pages(spark.createDataFrame(pages, LISTING_PAGES))).collect()
    assert sorted((r[0], *r[1:]) for r in found) == [
        ("broken", "e", 1, 0, 1, False), ("gap", "c", 2, 2, 0, False), ("models", None, 1, 1, 0, False),
        ("open", "d", 1, 0, 0, True)]


def test_listing_sync(spark):
    pages = [page("old", 1, "m", [("1", "OLD"), ("9", "OLD")], day=4),
             page("new", 1, "m", [("1", "A"), ("3", "B")], "t"), page("new", 2, "m", [("1", "C")], day=6),
             page("stops", 1, "n", [("1", "X")], "t", day=7), page("gone", 1, "o", [])]
    versions = [stored("m", "1"), stored("m", "1", 2, tags=[{"key": "k", "value": "v"}]), stored("m", "2"),
                stored("m", "4", 8), stored("m", "3", 7), stored("n", "1"), stored("n", "2"), stored("o", "1"),
                stored("p", "1")]
    synced = listings.listing_sync(parsed_pages(spark.createDataFrame(pages, LISTING_PAGES)),
                                   table(spark, "model_versions", versions))
    found = {(r["name"], r["version"]): (r["action"], r["status"], r["list_pos"]) for r in synced.collect()}
    assert found == {
        ("m", "1"): ("updated", "C", 2), ("m", "2"): ("deleted", "STORED", 0),
        ("m", "3"): ("kept", "STORED", 0), ("m", "4"): ("kept", "STORED", 0),  # landed after the listing
        ("n", "1"): ("kept", "STORED", 0), ("n", "2"): ("kept", "STORED", 0),  # no complete listing
        ("o", "1"): ("deleted", "STORED", 0), ("p", "1"): ("kept", "STORED", 0)}
    fresh = listings.listing_sync(parsed_pages(spark.createDataFrame(pages, LISTING_PAGES)),
                                  table(spark, "model_versions", []))
    assert {(r["name"], r["version"], r["action"]) for r in fresh.collect()} == {
        ("m", "1", "inserted"), ("m", "3", "inserted")}


@pytest.fixture
def landing(spark):
    """Writes all landed tables with the given pages and returns their folder."""
    def write(pages):
        root = tempfile.mkdtemp(prefix="regaudit-landing-")
        rows = {"model_versions": [stored("a", "1"), stored("a", "2", run_id="r"), stored("b", "x")]}
        for name in LANDED:
            table(spark, name, rows.get(name, [])).write.parquet(f"{root}/{name}.parquet")
        spark.createDataFrame(pages, LISTING_PAGES).write.parquet(f"{root}/listing_pages.parquet")
        return root
    return write


def test_extraction(spark, landing):
    pages = [page("models", 1, None, [], models=["a", "b", "c"]), page("a", 1, "a", [("2", "R"), ("5", "R")])]
    root, target, out = landing(pages), tempfile.mkdtemp() + "/table", tempfile.mkdtemp()
    run = lambda folder, where: inventory_jobs.registry_extraction(
        spark, folder, target, where, "host", "2026-01-02T03:04:05").first()
    # a: versions 2 and 5, one of them listed without the run it had; b: not an integer; c: no versions
    assert tuple(run(root, out)) == (3, 4, 1) == tuple(run(root, out + "/again"))
    table_ = spark.read.parquet(target)
    assert table_.count() == 4 and {r["workspace_host"] for r in table_.collect()} == {"host"}
    name = f"{out}/{inventory_jobs.csv_file_name('2026-01-02T03:04:05')}"
    assert inventory_jobs.read_inventory_csv(spark, name).count() == 4
    assert spark.read.json(name.replace(".csv", "_counters.json")).first()["total_rows"] == 4

    unfinished = landing(pages + [page("models 2", 1, None, [], "t", models=["d"])])
    other = tempfile.mkdtemp() + "/table"
    counters = inventory_jobs.registry_extraction(spark, unfinished, other, out + "/none").first()
    assert tuple(counters) == (4, 5, 1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(other)


def test_synced_versions_are_written(spark, landing):
    root, out = landing([page("a", 1, "a", [("2", "R"), ("5", "R")])]), tempfile.mkdtemp() + "/synced"
    registry_jobs.listing_sync(spark, root, out).count()
    left = spark.read.schema(LANDED["model_versions"]).parquet(out)
    assert {(r["name"], r["version"]) for r in left.collect()} == {("a", "2"), ("a", "5"), ("b", "x")}


def test_any_extraction_follows_from_the_history(spark):
    rows = [("a", 1, "x", "t1"), ("a", 1, "x", "t2"), ("a", 1, None, "t3"), ("a", 1, "x", "t4"), ("a", 1, "x", "t4"),
            ("b", 1, "", "t1"), ("b", 1, "", "t3"), ("c", 0, None, "t2"), ("c", 0, "", "t3"), ("c", 0, "", "t4")]
    columns = ["model_name", "version_number", "run_name"]
    table_ = spark.createDataFrame(rows, "model_name string, version_number long, run_name string, extracted_at string")
    periods = inventory_history.inventory_history(table_).cache()
    assert periods.count() == 7
    for t in ("t1", "t2", "t3", "t4"):
        held = periods.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        assert sorted(map(str, held.select(columns).collect())) == \
            sorted(map(str, table_.where(F.col("extracted_at") == t).select(columns).distinct().collect()))


def registry(spark, files, versions):
    return (table(spark, "registered_models", [{"name": n, "fetched_at": DAY(1)} for n in {v["name"] for v in versions}]),
            table(spark, "model_versions", versions),
            table(spark, "artifacts", [{"run_id": r, "path": p, "content": bytearray(c, "utf-8"), "fetched_at": DAY(1)}
                                       for r, p, c in files]), table(spark, "fetch_errors", []))


def test_signature_changes(spark):
    signature = lambda columns: f"signature:\n  inputs: '{json.dumps(columns)}'\n"
    column = lambda name, kind="long": {"name": name, "type": kind}
    inputs = {"r1": [column("b"), column("a"), column("z")], "r2": [column("a"), column("z"), column("b")],
              "r3": {"not": "a list"}, "r4": [column("a", "double"), {"name": "b"}, column("é"), column("é")],
              "r5": [{"name": "é", "type": "long"}, {"name": "a", "type": "double"}, {"name": "b", "type": None}],
              "r6": []}
    files = [(r, "model/MLmodel", signature(c)) for r, c in inputs.items()]
    versions = [stored("m", str(i + 1), list_pos=i, run_id=r) for i, r in enumerate([*inputs, None, "missing"])]
    found = version_files.signature_changes(*registry(spark, files, versions)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("m", 4, 2, ["é"], ["z"], ["a", "b"]), ("m", 6, 5, [], ["a", "b", "é"], [])]


def test_requirement_usage(spark):
    text = ("# made up\r\nNumPy==1.2 ; python_version > '3'\r\nscikit_learn>=1.0\r\n-r other.txt\r\n\r\n"
            "  My.-_Pkg [extra] == 2.0,<3 # why\r\nnumpy==1.2\r\nurl#part==1\r\na; b == 1\r\n???\r\nodd===3\r\n")
    files = [("r1", "model/requirements.txt", text), ("r2", "model/requirements.txt", "numpy==1.2\nnumpy"),
             ("r3", "model/other.txt", "numpy==1.2")]
    versions = [stored("m", "1", run_id="r1", current_stage="Production"), stored("m", "2", run_id="r1"),
                stored("n", "1", run_id="r2", current_stage="production"), stored("n", "2", run_id="r3")]
    found = version_files.requirement_usage(*registry(spark, files, versions)).collect()
    assert {tuple(r) for r in found} == {
        ("numpy", "1.2", 3, 2, 1), ("numpy", None, 1, 1, 0), ("scikit-learn", None, 2, 1, 1),
        ("my-pkg", "2.0", 2, 1, 1), ("url", "1", 2, 1, 1), ("a", None, 2, 1, 1), ("odd", "=3", 2, 1, 1)}
