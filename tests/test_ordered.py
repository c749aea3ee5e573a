"""Rank, previous row and median within groups, including one group that holds
most rows, against plain Python."""

from __future__ import annotations

import random
import statistics

from regaudit.operators.ordered import median_by_group, previous_in_group, rank_within_groups


def sample(n_hot=400, n_small=30):
    rnd = random.Random(11)
    rows = [("hot", rnd.randrange(10_000)) for _ in range(n_hot)]
    rows += [(f"g{i % 7}", rnd.randrange(100)) for i in range(n_small)]
    rows += [("one", 5)]
    return rows


def test_rank_and_previous(spark):
    rows = sample()
    df = spark.createDataFrame(rows, "g string, v long")
    ranked = rank_within_groups(df, ["g"], ["v"], partitions=8).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["rank"], r["v"]))
    for g, items in by_group.items():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for gg, v in rows if gg == g)
    distinct = spark.createDataFrame(sorted(set(rows)), "g string, v long")
    prev = {(r["g"], r["v"]): r["p"] for r in
            previous_in_group(distinct, ["g"], "v", {"v": "p"}).collect()}
    for g in {g for g, _ in rows}:
        values = sorted({v for gg, v in rows if gg == g})
        for i, v in enumerate(values):
            assert prev[(g, v)] == (values[i - 1] if i else None)


def test_median(spark):
    rows = sample() + [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["m"] for r in median_by_group(df, ["g"], "v", "m").collect()}
    for g in {g for g, v in rows if v is not None}:
        assert got[g] == statistics.median([v for gg, v in rows if gg == g and v is not None])
    assert "nulls" not in got


def test_version_stage_history(spark):
    from datetime import datetime, timezone

    from regaudit.operators.registry_reports import version_stage_history
    from regaudit.sources.schemas import LANDED

    def snap(name, version, day, stage):
        row = {"name": name, "version": version, "list_pos": 0, "creation_timestamp": 1,
               "current_stage": stage, "fetched_at": datetime(2026, 1, day, tzinfo=timezone.utc)}
        return tuple(row.get(f.name) for f in LANDED["model_versions"].fields)

    # made-up snapshots: m/1 goes Staging -> Production -> Archived, m/2 never changes
    rows = [snap("m", "1", 1, "Staging"), snap("m", "1", 2, "Staging"),
            snap("m", "1", 3, "Production"), snap("m", "1", 3, "Production"),
            snap("m", "1", 5, "Archived"), snap("m", "2", 1, None), snap("m", "2", 4, None),
            snap("m", "3", 1, None), snap("m", "3", 2, "None")]
    df = spark.createDataFrame(rows, LANDED["model_versions"])
    got = sorted((r["version"], r["fetched_at"].day, r["from_stage"], r["to_stage"])
                 for r in version_stage_history(df).collect())
    assert got == [("1", 3, "Staging", "Production"), ("1", 5, "Production", "Archived"),
                   ("3", 2, None, "None")]
