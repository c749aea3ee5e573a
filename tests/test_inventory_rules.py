"""The inventory's null, ordering and failure rules on a small hand-made
registry (all names, ids and messages here are made up for the test)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from regaudit.operators import inventory as inv
from regaudit.operators import lineage as ln
from regaudit.sources.schemas import LANDED

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 1, 2, tzinfo=timezone.utc)

MLMODEL_R1 = b"""flavors:
  python_function:
    loader_module: pkg.feature_store.model
signature:
  inputs: in1
  outputs: out1
"""
SPEC_R1 = b"""input_tables:
  - t1: {}
input_columns:
  - c: {source: feature_store, table_name: t1, lookup_key: [k]}
"""
MLMODEL_R3 = b"flavors:\n  sklearn: {}\nsignature:\n  inputs: sig3\n"
LONG_MESSAGE = "E" * 250


def kv(**pairs):
    return [{"key": k, "value": v} for k, v in pairs.items()]


def table(spark, name, rows):
    schema = LANDED[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def registry(spark):
    models = table(spark, "registered_models", [
        {"name": "m1", "description": None, "creation_timestamp": 1, "fetched_at": T1},
        {"name": "m2", "description": "d2", "creation_timestamp": 1, "fetched_at": T1},
        {"name": "m3", "description": "old", "creation_timestamp": 1, "fetched_at": T0},
        {"name": "m3", "description": "new", "creation_timestamp": 1, "fetched_at": T1},
        {"name": "shared_a", "description": "", "creation_timestamp": 1, "fetched_at": T1},
        {"name": "it's \"q\"", "description": None, "creation_timestamp": 1, "fetched_at": T1},
    ])

    def version(name, text, pos, run, **extra):
        return {"name": name, "version": text, "list_pos": pos, "run_id": run, "status": "READY",
                "creation_timestamp": 10 + pos, "fetched_at": T1, **extra}

    versions = table(spark, "model_versions", [
        version("m1", "1", 0, "r1", tags=kv(a="1", b="2") + kv(a="3"), current_stage="Production"),
        version("m1", "2", 1, "r2"),
        version("m1", "v3", 2, "r1"),
        version("m1", "4", 3, "r1"),
        version("m2", "1", 0, "r1"),
        version("shared_a", "1", 0, "r1"),
        version("shared_a", " 2 ", 1, ""),
        version("it's \"q\"", "1_0", 0, "r3"),
        version("orphan", "1", 0, "r1"),
    ])
    history_tag = {"key": "mlflow.log-model.history", "value": "[{}]"}
    runs = table(spark, "runs", [
        {"run_id": "r1", "experiment_id": "e1", "artifact_uri": "a", "status": "RUNNING",
         "user_id": "u", "start_time": 1, "lifecycle_stage": "active", "fetched_at": T0},
        {"run_id": "r1", "experiment_id": "e1", "artifact_uri": "a", "status": "FINISHED",
         "user_id": "u", "start_time": 1, "end_time": 5, "lifecycle_stage": "active",
         "fetched_at": T1,
         "tags": kv(**{"mlflow.source.name": "", "mlflow.databricks.notebookPath": "nb",
                       "mlflow.user": "u1", "mlflow.datasets": ""}) + [history_tag],
         "params": kv(a="1") + kv(a="2"),
         "metrics": [{"key": "auc", "value": float("nan"), "timestamp": 1, "step": 0}],
         "dataset_inputs": [{"name": "d", "digest": "x", "source_type": None, "source": "s",
                             "schema": None}]},
        {"run_id": "r3", "experiment_id": "e9", "artifact_uri": "a", "status": "FINISHED",
         "user_id": "u", "start_time": 1, "lifecycle_stage": "active", "fetched_at": T1},
    ])
    experiments = table(spark, "experiments", [
        {"experiment_id": "e1", "name": "/exp", "artifact_location": "x", "lifecycle_stage": "active",
         "creation_time": 1, "last_update_time": 1, "fetched_at": T1,
         "tags": kv(**{"mlflow.ownerEmail": "owner@x"})},
    ])
    artifacts = table(spark, "artifacts", [
        {"run_id": "r1", "path": "model/MLmodel", "content": bytearray(MLMODEL_R1), "fetched_at": T1},
        {"run_id": "r1", "path": "model/data/feature_store/feature_spec.yaml",
         "content": bytearray(SPEC_R1), "fetched_at": T1},
        {"run_id": "r3", "path": "model/MLmodel", "content": bytearray(MLMODEL_R3), "fetched_at": T1},
    ])
    errors = table(spark, "fetch_errors", [
        {"entity": "versions", "key": "m2", "message": "", "fetched_at": T1},
        {"entity": "run", "key": "r3", "message": LONG_MESSAGE, "fetched_at": T1},
    ])
    return models, versions, runs, experiments, artifacts, errors


@pytest.fixture(scope="module")
def rows(registry):
    df = inv.registry_inventory(*registry, workspace_host="host", extracted_at="2026-01-03T00:00:00")
    return {(r["model_name"], r["version_number"]): r.asDict() for r in df.collect()}


def test_row_set_and_placeholders(rows):
    assert set(rows) == {("m1", 1), ("m1", 2), ("m1", -1), ("m2", -1), ("m3", 0),
                         ("shared_a", 1), ("shared_a", 2), ("it's \"q\"", 10)}
    assert rows[("m1", -1)]["extraction_error"] == "invalid literal for int() with base 10: 'v3'"
    assert rows[("m2", -1)]["version_status"] == "ERROR" and rows[("m2", -1)]["extraction_error"] == ""
    assert rows[("m3", 0)]["version_status"] == "NO_VERSIONS"
    assert rows[("m3", 0)]["model_description"] == "new"
    placeholder = rows[("m3", 0)]
    assert placeholder["version_description"] is None and placeholder["run_tags_json"] is None
    assert all(r["workspace_host"] == "host" and r["extracted_at"] == "2026-01-03T00:00:00"
               for r in rows.values())


def test_resolved_run_columns(rows):
    r = rows[("m1", 1)]
    assert r["model_description"] == "" and r["version_run_link"] == ""
    assert json.loads(r["version_tags"]) == {"a": "3", "b": "2"}
    assert r["run_status"] == "FINISHED" and r["run_end_time"] == 5
    assert r["run_source_notebook_path"] == "" and r["mlflow_notebook_path"] == "nb"
    assert r["run_git_commit"] == "" and r["job_id"] is None
    assert r["experiment_owner_email"] == "owner@x" and r["run_experiment_name"] == "/exp"
    assert json.loads(r["run_params_json"]) == {"a": "2"}
    assert r["run_metrics_json"] == '{"auc":NaN}'
    assert r["model_flavors"] == "[]"
    assert r["loader_module"] == "pkg.feature_store.model"
    assert json.loads(r["feature_tables_json"]) == [
        {"table_name": "t1", "features": ["c"], "lookup_keys": ["k"]}]
    assert r["datasets_tag_json"] is None
    assert json.loads(r["dataset_inputs_json"]) == [
        {"name": "d", "digest": "x", "source_type": None, "source": "s", "schema": None}]
    assert r["model_signature_inputs"] == "in1" and r["extraction_error"] is None


def test_shared_run_shares_lineage(rows):
    a, b = rows[("m1", 1)], rows[("shared_a", 1)]
    for c in ln.LINEAGE_COLUMNS:
        assert a[c] == b[c], c


def test_unresolved_runs(rows):
    missing = rows[("m1", 2)]
    assert missing["extraction_error"] == "run not found: r2"
    assert missing["run_status"] is None and missing["run_source_type"] is None
    failed = rows[("it's \"q\"", 10)]
    assert failed["extraction_error"] == "E" * 200
    assert failed["run_status"] is None and failed["run_tags_json"] is None
    assert failed["model_signature_inputs"] == "sig3" and failed["model_flavors"] == '["sklearn"]'
    assert failed["loader_module"] is None and failed["dataset_inputs_json"] is None
    no_run = rows[("shared_a", 2)]
    assert no_run["version_run_id"] == "" and no_run["extraction_error"] is None
    assert all(no_run[c] is None for c in ln.LINEAGE_COLUMNS)


def test_switches_blank_payloads(registry):
    df = inv.registry_inventory(*registry, include_run_params=False, include_run_metrics=False)
    r = df.where("model_name = 'm1' AND version_number = 1").first()
    assert r["run_params_json"] is None and r["run_metrics_json"] is None
    assert r["run_tags_json"] is not None


def test_extraction_stats(registry):
    models, versions, runs, _, _, errors = registry
    s = inv.extraction_stats(models, versions, runs, errors).first()
    assert (s["total_models"], s["total_rows"], s["errors"]) == (5, 8, 3)


def test_inventory_schema_is_declared(registry, spark):
    empty = [spark.createDataFrame([], LANDED[n]) for n in
             ("registered_models", "model_versions", "runs", "experiments", "artifacts",
              "fetch_errors")]
    df = inv.registry_inventory(*empty)
    assert df.count() == 0 and len(df.columns) == 47
    assert df.schema["version_number"].dataType.simpleString() == "bigint"
