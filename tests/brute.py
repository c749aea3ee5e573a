"""Plain-Python versions of the jobs that have no reference SQL, written from
their definitions over rows read with pyarrow. They are slow and simple on
purpose: the tests compare the Spark jobs with them on small tables."""

from __future__ import annotations

import json
import math
import unicodedata

import pyarrow.parquet as pq
import yaml

DESCRIPTOR = "model/MLmodel"
SPEC = "model/data/feature_store/feature_spec.yaml"


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def latest(rows, key):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    return best


def as_map(entries, value="value"):
    out = {}
    for e in entries or []:
        if e["key"] is not None:
            out.pop(e["key"], None)
            out[e["key"]] = e[value]
    return out


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, default=str, ensure_ascii=False)


def py_int(s):
    try:
        if s is None or any(ch.isdigit() and not ch.isascii() for ch in s):
            return None
        n = int(s)
        return n if -2 ** 63 <= n < 2 ** 63 else None
    except ValueError:
        return None


def read_yaml(content):
    if content is None:
        return "empty", None
    try:
        t = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return "not_yaml", None
    if not t.strip():
        return "empty", None
    try:
        return None, yaml.safe_load(t.replace("\r\n", "\n").replace("\r", "\n"))
    except yaml.YAMLError:
        return "not_yaml", None


def files(root, path):
    out = {}
    for r in load(root, "artifacts"):
        if r["path"] == path:
            if r["run_id"] not in out or r["fetched_at"] > out[r["run_id"]]["fetched_at"]:
                out[r["run_id"]] = r
    return {k: v["content"] for k, v in out.items()}


def spec_parts(content):
    """(tables, columns, usable) of one spec file, or None if unparsable."""
    reason, doc = read_yaml(content)
    if reason or not isinstance(doc, dict):
        return None

    def pairs(section):
        """(key, value) of every mapping listed in a section."""
        listed = doc.get(section)
        return [p for e in listed if isinstance(e, dict) for p in e.items()] \
            if isinstance(listed, list) else []

    def keys(about):
        found = about.get("lookup_key", [])
        return [text(k) for k in found] if isinstance(found, (str, list)) else None

    columns = [{"column_name": text(n), "table_name": text(about.get("table_name", "")),
                "feature_name": text(about.get("feature_name", n)), "lookup_keys": keys(about)}
               for n, about in pairs("input_columns")
               if isinstance(about, dict) and about.get("source") == "feature_store"]
    usable = all(doc.get(section, "absent") is not None for section in ("input_tables", "input_columns"))
    return [text(name) for name, _ in pairs("input_tables")], columns, usable


def feature_tables_of(content):
    """Columns grouped by table; a table declared again stays empty the second time."""
    tables, columns, usable = spec_parts(content) or ([], [], False)
    if not usable or not tables:
        return None
    own = {t: [c for c in columns if c["table_name"] == t] for t in tables}
    if any(c["lookup_keys"] is None for group in own.values() for c in group):
        return None
    groups = [own.pop(t, []) for t in tables]
    return [{"table_name": t, "features": [c["feature_name"] for c in group],
             "lookup_keys": list(dict.fromkeys(k for c in group for k in c["lookup_keys"]))}
            for t, group in zip(tables, groups)]


def resolved_run_ids(root):
    runs = {r["run_id"] for r in load(root, "runs")}
    failed = {r["key"] for r in load(root, "fetch_errors") if r["entity"] == "run"}
    return runs - failed


def usable_versions(root):
    names = {}
    for (name,), r in latest(load(root, "registered_models"), ["name"]).items():
        names[name] = r["description"]
    failed = {r["key"] for r in load(root, "fetch_errors") if r["entity"] == "versions"}
    by_model = {}
    for (name, version), r in latest(load(root, "model_versions"), ["name", "version"]).items():
        if name in names and name not in failed:
            by_model.setdefault(name, []).append(r)
    out = []
    for name, rows in by_model.items():
        bad = [r["list_pos"] for r in rows if py_int(r["version"]) is None]
        cut = min(bad) if bad else None
        for r in rows:
            n = py_int(r["version"])
            if n is not None and (cut is None or r["list_pos"] < cut):
                out.append({**r, "n": n})
    return out


def run_ancestry(root):
    parent = {}
    for (rid,), r in latest(load(root, "runs"), ["run_id"]).items():
        parent[rid] = as_map(r["tags"]).get("mlflow.parentRunId") or None
    out = {}
    for start in parent:
        seen, cur, hops = {start}, start, 0
        while True:
            p = parent[cur]
            if p is None:
                out[start] = (cur, hops, False)
                break
            if p not in parent:
                out[start] = (cur, hops, True)
                break
            if p in seen:
                out[start] = (None, None, True)
                break
            seen.add(p)
            cur, hops = p, hops + 1
    return out


def fold(name):
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name.strip()).casefold())


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)
