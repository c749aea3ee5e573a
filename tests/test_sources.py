"""Sources and sinks: landed pages, artifact trees, the fetcher, CSV export and
the partitioned inventory table (all records below are made up for the test)."""

from __future__ import annotations

import json
import os
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from compare import rows_of
from regaudit.operators import inventory as inv
from regaudit.operators.inventory_diff import inventory_diff
from regaudit.plans import inventory_jobs, registry_jobs
from regaudit.sources import fetch as fetcher
from regaudit.sources.artifact_tree import read_artifact_tree
from regaudit.sources.landing import Landing
from regaudit.sources.pages import read_model_pages, read_version_pages
from regaudit.sources.schemas import INVENTORY, LANDED


def scratch() -> str:
    return tempfile.mkdtemp(prefix="regaudit-", dir="/tmp")


def test_listing_pages_keep_every_page_and_repeat(spark):
    folder = scratch()
    pages = [
        {"page": 0, "fetched_at": "2026-01-01T00:00:00Z", "next_page_token": "t1",
         "registered_models": [{"name": "it's \"m\"", "description": None,
                                "creation_timestamp": 1, "tags": [{"key": "a", "value": "1"}]},
                               {"name": "b", "description": "x", "creation_timestamp": 2}]},
        {"page": 1, "fetched_at": "2026-01-01T00:00:01Z", "next_page_token": None,
         "registered_models": [{"name": "b", "description": "x", "creation_timestamp": 2}]},
    ]
    with open(f"{folder}/models.json", "w") as out:
        out.write("\n".join(json.dumps(p) for p in pages))
    rows = read_model_pages(spark, f"{folder}/models.json").collect()
    assert sorted(r["name"] for r in rows) == ["b", "b", "it's \"m\""]
    quoted = [r for r in rows if r["name"].startswith("it")][0]
    assert quoted["tags"][0]["key"] == "a" and quoted["fetched_at"] is not None

    versions = [{"page": p, "fetched_at": "2026-01-01T00:00:00Z",
                 "model_versions": [{"name": "b", "version": str(p * 2 + i), "run_id": "r"}
                                    for i in range(2)]} for p in range(3)]
    with open(f"{folder}/versions.json", "w") as out:
        out.write("\n".join(json.dumps(p) for p in versions))
    got = sorted(read_version_pages(spark, f"{folder}/versions.json").collect(),
                 key=lambda r: r["list_pos"])
    assert [r["version"] for r in got] == [str(i) for i in range(6)]


def test_artifact_tree_matches_landed_rows(spark, tiny):
    folder = scratch()
    landed = Landing(spark, tiny).artifacts.limit(40).collect()
    for r in landed:
        target = os.path.join(folder, r["run_id"], r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(bytes(r["content"]))
    got = read_artifact_tree(spark, folder).collect()
    expected = {(r["run_id"], r["path"], bytes(r["content"])) for r in landed
                if r["path"] in ("model/MLmodel", "model/data/feature_store/feature_spec.yaml")}
    assert {(r["run_id"], r["path"], bytes(r["content"])) for r in got} == expected


# The made-up client below runs inside Spark tasks; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeClient:
    """An in-process stand-in for a registry client (made-up records)."""

    def search_model_versions(self, name):
        if name == "broken":
            raise RuntimeError("RESOURCE_EXHAUSTED: rate limit")
        return [{"name": name, "version": "1", "run_id": "r1", "creation_timestamp": 1},
                {"name": name, "version": "2", "run_id": "", "creation_timestamp": 2}]

    def get_run(self, run_id):
        if run_id != "r1":
            raise KeyError(run_id)
        return {"run_id": run_id, "experiment_id": "e1", "artifact_uri": "a", "status": "FINISHED",
                "user_id": "u", "start_time": 1, "lifecycle_stage": "active",
                "tags": [{"key": "mlflow.user", "value": "u"}]}

    def get_experiment(self, experiment_id):
        return {"experiment_id": experiment_id, "name": "/e", "artifact_location": "x",
                "lifecycle_stage": "active", "creation_time": 1, "last_update_time": 1}

    def download_artifact(self, run_id, path):
        return b"flavors: {}\n" if path == "model/MLmodel" else None


def test_fetch_lands_records_and_errors(spark):
    keys = spark.createDataFrame([("versions", "m'q"), ("versions", "broken"), ("run", "r1"),
                                  ("run", "r9"), ("experiment", "e1"),
                                  ("artifact", "r1/model/MLmodel"),
                                  ("artifact", "r1/model/data/feature_store/feature_spec.yaml"),
                                  ("run", "r1")], "entity string, key string")
    paths = fetcher.land(spark, fetcher.fetch(keys, FakeClient, partitions=3), scratch())
    versions = spark.read.parquet(paths["model_versions"]).collect()
    assert sorted((r["name"], r["version"], r["list_pos"]) for r in versions) == \
        [("m'q", "1", 0), ("m'q", "2", 1)]
    runs = spark.read.parquet(paths["runs"]).collect()
    assert [r["run_id"] for r in runs] == ["r1"] and runs[0]["tags"][0]["value"] == "u"
    assert spark.read.parquet(paths["experiments"]).count() == 1
    assert spark.read.parquet(paths["artifacts"]).select("path").first()[0] == "model/MLmodel"
    errors = {(r["entity"], r["key"]): r["message"] for r in
              spark.read.parquet(paths["fetch_errors"]).collect()}
    assert set(errors) == {("versions", "broken"), ("run", "r9"),
                           ("artifact", "r1/model/data/feature_store/feature_spec.yaml")}
    assert errors[("versions", "broken")].startswith("RuntimeError: RESOURCE_EXHAUSTED")


def test_csv_export_round_trip(spark, tiny):
    stamp = "2026-03-04T05:06:07.123456"
    out = inventory_jobs.inventory_csv_export(spark, tiny, out_dir=scratch(), extracted_at=stamp,
                                              workspace_host="host").first()
    assert out["csv_path"].endswith("mlflow_registry_metadata_20260304_050607.csv")
    assert out["column_count"] == 47
    back = inventory_jobs.read_inventory_csv(spark, out["csv_path"])
    L = Landing(spark, tiny)
    expected = inv.registry_inventory(L.registered_models, L.model_versions, L.runs,
                                      L.experiments, L.artifacts, L.fetch_errors,
                                      workspace_host="host", extracted_at=stamp)
    assert out["row_count"] == expected.count()
    assert rows_of(back.collect()) == rows_of(expected.collect())
    assert back.where(F.col("version_description") == "").count() > 0
    assert back.where(F.col("version_description").isNull()).count() > 0


def test_table_write_replaces_only_its_extraction(spark, tiny):
    table = scratch() + "/inventory"
    first = inventory_jobs.inventory_table_write(spark, tiny, table, "2026-01-01T00:00:00").first()
    again = inventory_jobs.inventory_table_write(spark, tiny, table, "2026-01-01T00:00:00").first()
    other = inventory_jobs.inventory_table_write(spark, tiny, table, "2026-01-02T00:00:00").first()
    total = inventory_jobs.extraction_stats(spark, tiny).first()["total_rows"]
    assert first["rows_written"] == again["rows_written"] == other["rows_written"] == total
    stored = spark.read.parquet(table).groupBy("extracted_at").count().collect()
    assert sorted(r["count"] for r in stored) == [total, total]


def test_table_write_without_rows_empties_its_extraction(spark, tiny):
    table, empty, stamp = scratch() + "/inventory", scratch(), "2026-01-01T00:00:00"
    for name in LANDED:
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert inventory_jobs.inventory_table_write(spark, tiny, table, stamp).first()["rows_written"] > 0
    assert inventory_jobs.inventory_table_write(spark, empty, table, stamp).first()["rows_written"] == 0
    assert spark.read.schema(INVENTORY).parquet(table).count() == 0


def test_csv_keeps_texts_that_read_like_its_null_mark(spark, tiny):
    for host in ("\\N", "\\\\N", "a\\N"):
        out = inventory_jobs.inventory_csv_export(spark, tiny, out_dir=scratch(),
                                                  workspace_host=host).first()
        back = inventory_jobs.read_inventory_csv(spark, out["csv_path"])
        assert [r[0] for r in back.select("workspace_host").distinct().collect()] == [host]


def test_landed_pages(spark):
    """The pages are made up for this test; two of them are broken on purpose."""
    root, aside = scratch(), scratch() + "/aside"
    pages = [("v", 1, '{"model_versions": [{"name": "m", "version": 1}, {"name": "m", "version": "2"}]}'),
             ("v", 1, '{"model_versions": [{"name": "m", "version": 1}, {"name": "m", "version": "2"}]}'),
             ("v", 2, '{"model_versions": [{"name": "m", "ver'),
             ("v", 3, """{
                "model_versions": [{"name": "m", "version": true, "status": 5, "aliases": ["a"],
                  "tags": [{"key": "k", "value": "1"}, {"key": "k", "value": "2"}]}]}"""),
             ("m", 1, '{"registered_models": [{"name": "", "tags": {"x": "y"}, "status": "S"}]}'),
             ("m", 2, '{"registered_models": [{"name": null}]}'),
             ("m", 3, '{"registered_models": null}')]
    spark.createDataFrame(pages, "listing_id string, page long, body string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp")) \
        .write.parquet(f"{root}/listing_pages.parquet")
    rows = registry_jobs.landed_pages(spark, root, aside).collect()
    got = sorted((r.entity, r.list_pos, r.name, r.version, r.status, r.tags, r.aliases) for r in rows)
    assert got == [("model", 0, "", None, None, {"x": "y"}, None),
                   ("version", 0, "m", "1", None, {}, None),
                   ("version", 1, "m", "2", None, {}, None),
                   ("version", 2, "m", None, None, {"k": "2"}, ["a"])]
    assert sorted(tuple(r)[:2] for r in spark.read.parquet(aside).collect()) == [("m", 2), ("v", 2)]


def test_inventory_diff(spark):
    rows = [("a", 1, "old", None), ("a", 1, "old", None), ("a", 1, "new", ""), ("a", 2, "old", "x"),
            ("b", 1, "new", "x"), ("c", 1, "old", "x"), ("c", 1, "new", "x")]
    table = spark.createDataFrame(rows, "model_name string, version_number long, "
                                        "extracted_at string, run_name string")
    table = table.select(*[F.col(f.name) if f.name in table.columns else
                           F.lit(None).cast(f.dataType).alias(f.name) for f in INVENTORY.fields])
    found = {(r[0], r[1]): (r[2], [tuple(c) for c in r[3]])
             for r in inventory_diff(table, "old", "new").collect()}
    assert found == {("a", 1): ("changed", [("run_name", None, "")]),
                     ("a", 2): ("removed", []), ("b", 1): ("added", [])}
    assert {r.change for r in inventory_diff(table, None, "new").collect()} == {"added"}
