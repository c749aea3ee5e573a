"""Jobs without reference SQL against plain-Python versions (tests/brute.py),
on regular tables and on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import json
import math

import pytest

import brute
from compare import data_root
from regaudit.plans import inventory_jobs, lineage_jobs, registry_jobs, run_jobs

FOLDERS = ["sf0.01", "odd"]


def root_of(folder):
    return f"{data_root()}/{folder}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_spec_tables_and_columns(spark, folder):
    root = root_of(folder)
    tables, columns = {}, {}
    for run_id, content in brute.files(root, brute.SPEC).items():
        parts = brute.spec_parts(content)
        if parts:
            for i, t in enumerate(parts[0]):
                tables[(run_id, i)] = t
            for i, c in enumerate(parts[1]):
                columns[(run_id, i)] = c
    got_t = {(r["run_id"], r["pos"]): r["table_name"]
             for r in lineage_jobs.feature_spec_tables(spark, root).collect()}
    got_c = {(r["run_id"], r["pos"]): {k: r[k] for k in ("column_name", "table_name",
                                                        "feature_name", "lookup_keys")}
             for r in lineage_jobs.feature_spec_columns(spark, root).collect()}
    assert got_t == tables and got_c == columns


@pytest.mark.parametrize("folder", FOLDERS)
def test_artifact_parse_failures(spark, folder):
    root = root_of(folder)
    expected = {}
    for r in brute.load(root, "artifacts"):
        if r["path"] not in (brute.DESCRIPTOR, brute.SPEC):
            continue
        reason, doc = brute.read_yaml(r["content"])
        if reason is None and not isinstance(doc, dict):
            reason = "not_mapping"
        if reason is None and r["path"] == brute.DESCRIPTOR:
            sig = doc.get("signature")
            if sig and not isinstance(sig, dict):
                reason = "bad_signature"
            elif "flavors" in doc and not isinstance(doc["flavors"], dict):
                reason = "bad_flavors"
        elif reason is None:
            for key in ("input_tables", "input_columns"):
                if key in doc and not isinstance(doc[key], list):
                    reason = "bad_tables"
        if reason:
            expected[(r["run_id"], r["path"])] = reason
    got = {(r["run_id"], r["path"]): r["reason"]
           for r in lineage_jobs.artifact_parse_failures(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_ancestry_roots(spark, folder):
    root = root_of(folder)
    got = {r["run_id"]: (r["root_run_id"], r["depth"], r["broken_chain"])
           for r in run_jobs.run_ancestry_roots(spark, root).collect()}
    assert got == brute.run_ancestry(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_folding_queries(spark, folder):
    root = root_of(folder)
    names = {r["name"] for r in brute.load(root, "registered_models")}
    groups = {}
    for n in names:
        groups.setdefault(brute.fold(n), []).append(n)
    expected = {k: (sorted(v), len(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["folded_name"]: (list(r["names"]), r["name_count"])
           for r in registry_jobs.name_case_collisions(spark, root).collect()}
    assert got == expected
    cur = brute.latest(brute.load(root, "model_versions"), ["name", "version"])
    folded = {}
    for n in names:
        folded.setdefault(n.casefold(), []).append(n)
    expected = {k: (r["run_id"], min(folded[k[0].casefold()]) if k[0].casefold() in folded else None)
                for k, r in cur.items() if k[0] not in names}
    got = {(r["name"], r["version"]): (r["run_id"], r["case_match"])
           for r in registry_jobs.orphan_versions(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_errors(spark, folder):
    root = root_of(folder)
    models = brute.latest(brute.load(root, "registered_models"), ["name"])
    failed = brute.latest([dict(r, name=r["key"]) for r in brute.load(root, "fetch_errors")
                           if r["entity"] == "versions"], ["name"])
    cur = brute.latest(brute.load(root, "model_versions"), ["name", "version"])
    expected = {}
    for (name,), m in models.items():
        if (name,) in failed:
            expected[name] = failed[(name,)]["message"][:200]
            continue
        bad = sorted((r["list_pos"], r["version"]) for (n, _), r in cur.items()
                     if n == name and brute.py_int(r["version"]) is None)
        if bad:
            expected[name] = ("invalid literal for int() with base 10: " + repr(bad[0][1]))[:200]
    got = {r["model_name"]: r["extraction_error"]
           for r in registry_jobs.model_errors(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_payloads_and_dataset_inputs(spark, folder):
    root = root_of(folder)
    runs = brute.latest(brute.load(root, "runs"), ["run_id"])

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        if isinstance(a, dict) and isinstance(b, dict):
            return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
        return a == b
    for r in run_jobs.run_payloads(spark, root).collect():
        src = runs[(r["run_id"],)]
        assert json.loads(r["run_params_json"]) == brute.as_map(src["params"])
        assert same(json.loads(r["run_metrics_json"]), brute.as_map(src["metrics"]))
        assert json.loads(r["run_tags_json"]) == brute.as_map(src["tags"])
    for r in run_jobs.dataset_inputs(spark, root).collect():
        src = runs[(r["run_id"],)]["dataset_inputs"]
        expected = [dict(d) for d in src] if src else None
        assert (None if r["dataset_inputs_json"] is None
                else json.loads(r["dataset_inputs_json"])) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_entities(spark, folder):
    root = root_of(folder)
    runs = brute.latest(brute.load(root, "runs"), ["run_id"])
    snaps = {}
    for r in brute.load(root, "runs"):
        snaps.setdefault(r["run_id"], set()).add(r["fetched_at"])
    for r in registry_jobs.current_runs(spark, root).collect():
        src = runs[(r["run_id"],)]
        assert r["tags"] == brute.as_map(src["tags"]) and r["params"] == brute.as_map(src["params"])
        assert r["snapshots"] == len(snaps[r["run_id"]])
        assert r["dataset_count"] == len(src["dataset_inputs"] or [])
    versions = brute.latest(brute.load(root, "model_versions"), ["name", "version"])
    got = registry_jobs.current_versions(spark, root).collect()
    assert len(got) == len(versions)
    for r in got:
        src = versions[(r["name"], r["version"])]
        assert r["tags"] == brute.as_map(src["tags"]) and r["aliases"] == (src["aliases"] or [])
        assert r["list_pos"] == src["list_pos"] and r["run_id"] == src["run_id"]
    tags = {(r["entity"], tuple(r["entity_key"])): r["tags"]
            for r in registry_jobs.normalize_tags(spark, root).collect()}
    assert tags[("run", (next(iter(runs))[0],))] == brute.as_map(next(iter(runs.values()))["tags"])
    assert len(tags) == (len(brute.latest(brute.load(root, "registered_models"), ["name"]))
                         + len(versions) + len(runs) + len(brute.load(root, "experiments")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_aggregates_within_tolerance(spark, folder):
    root = root_of(folder)
    runs = brute.latest(brute.load(root, "runs"), ["run_id"]).values()
    users, durations = {}, {}
    for r in runs:
        users.setdefault(r["experiment_id"], set()).add(r["user_id"])
        if r["status"] == "FINISHED" and r["end_time"] is not None and r["end_time"] >= r["start_time"]:
            durations.setdefault(r["experiment_id"], []).append(r["end_time"] - r["start_time"])
    for r in run_jobs.approx_distinct_users(spark, root).collect():
        exact = len(users[r["experiment_id"]])
        if exact <= 100:
            assert r["approx_users"] == exact
        assert abs(r["approx_users"] - exact) <= max(1, round(0.05 * exact))
    for r in run_jobs.run_duration_quantiles(spark, root).collect():
        values = sorted(durations[r["experiment_id"]])
        n = len(values)
        assert r["run_count"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n), (q, n)


def test_inventory_rows_for_models_match_full(spark):
    root = root_of("sf0.01")
    full = inventory_jobs.registry_inventory(spark, root, extracted_at="t")
    names = [r[0] for r in full.select("model_name").distinct().orderBy("model_name").limit(7)
             .collect()]
    part = inventory_jobs.inventory_for_models(spark, root, names, extracted_at="t")
    from compare import rows_of
    assert rows_of(part.collect()) == rows_of(full.where(full.model_name.isin(names)).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_artifact_files(spark, folder):
    root = root_of(folder)
    desc, spec = brute.files(root, brute.DESCRIPTOR), brute.files(root, brute.SPEC)
    expected = {rid: (desc.get(rid), spec.get(rid)) for rid in set(desc) | set(spec)}
    got = {r["run_id"]: (None if r["descriptor"] is None else bytes(r["descriptor"]),
                         None if r["feature_spec"] is None else bytes(r["feature_spec"]))
           for r in lineage_jobs.model_artifact_files(spark, root).collect()}
    assert got == {k: tuple(None if x is None else bytes(x) for x in v)
                   for k, v in expected.items()}


JSON_COLUMNS = {"version_tags", "model_flavors", "feature_tables_json", "dataset_inputs_json",
                "run_params_json", "run_metrics_json", "run_tags_json"}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b
