"""Graph walks against brute-force walks on made-up graphs."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from regaudit.operators import graphs
from regaudit.sources.schemas import LANDED

T = datetime(2026, 1, 1, tzinfo=timezone.utc)


def brute_roots(parent: dict):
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


def runs_frame(spark, parent: dict):
    rows = []
    for run, p in parent.items():
        tags = [] if p is None else [{"key": "mlflow.parentRunId", "value": p}]
        row = {"run_id": run, "experiment_id": "e", "artifact_uri": "a", "status": "FINISHED",
               "user_id": "u", "start_time": 1, "lifecycle_stage": "active", "tags": tags,
               "fetched_at": T}
        rows.append(tuple(row.get(f.name) for f in LANDED["runs"].fields))
    return spark.createDataFrame(rows, LANDED["runs"])


def test_ancestry_matches_brute_force(spark):
    rnd = random.Random(7)
    parent = {"a": None, "b": "a", "c": "b", "d": "c", "e": "zz", "f": "e", "g": "g",
              "h": "i", "i": "h", "j": "h", "k": ""}
    for i in range(60):  # a long chain plus random trees
        parent[f"n{i}"] = f"n{i - 1}" if i else "a"
    for i in range(40):
        parent[f"r{i}"] = rnd.choice([None, "missing", *parent.keys()])
    parent["k"] = None  # an empty parent tag means top level
    got = {r["run_id"]: (r["root_run_id"], r["depth"], r["broken_chain"])
           for r in graphs.run_ancestry_roots(runs_frame(spark, {**parent, "k": ""})).collect()}
    assert got == brute_roots(parent)


def brute_components(nodes, pairs):
    label = {n: n for n in nodes}
    changed = True
    hub_nodes = {}
    for n, h in pairs:
        hub_nodes.setdefault(h, set()).add(n)
    while changed:
        changed = False
        for members in hub_nodes.values():
            low = min(label[m] for m in members)
            for m in members:
                if label[m] > low:
                    label[m], changed = low, True
    return label


def test_components_match_brute_force(spark):
    rnd = random.Random(3)
    nodes = [f"m{i:02d}" for i in range(50)]
    pairs = {(rnd.choice(nodes), f"h{rnd.randrange(30)}") for _ in range(45)}
    pairs |= {(f"m{i:02d}", "chain" + str(i // 2)) for i in range(20, 40)}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(sorted(pairs), "node string, hub string")
    got = {r["node"]: r["label"] for r in graphs.connected_components(node_df, edge_df).collect()}
    assert got == brute_components(nodes, pairs)
