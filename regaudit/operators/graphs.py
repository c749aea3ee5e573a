"""Graph walks over the registry: run ancestry and lineage components.

Both are iterative Spark jobs whose joins scale with the data, not with the
depth of a chain or the size of a component held in one place:

* run ancestry uses pointer doubling, so a chain of depth d needs about
  log2(d) join rounds, however long it is;
* lineage components use min-label propagation over a bipartite
  model-resource graph, each round a partially aggregated ``groupBy``, so a
  resource shared by a large share of versions is combined map-side.

Each round's state is written to the shared checkpoint folder and read back, which cuts
the lineage and lets a lost executor recompute only the current round. The
driver only ever reads one count per round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.entries import entry_value
from regaudit.operators.current import latest_runs
from regaudit.operators.runs import TAG_PARENT_RUN
from regaudit.session import discard, saved


def run_parents(runs: DataFrame) -> DataFrame:
    """``run_id`` and ``parent`` (NULL for a top-level run) of each current run."""
    r = latest_runs(runs, ["tags"])
    return r.select("run_id", F.nullif(entry_value("tags", TAG_PARENT_RUN), F.lit(""))
                    .alias("parent"))


def run_ancestry_roots(runs: DataFrame) -> DataFrame:
    """Per run: its top-level ancestor, the hops to it and whether the chain
    is broken (a parent id absent from the runs) or cyclic (NULL root/depth).

    State per run: a pointer ``target`` reached after ``hops`` steps and
    ``done`` once the walk from ``target`` cannot continue. Each round replaces
    an open pointer by its target's pointer, doubling the distance covered.
    After ceil(log2(n)) + 1 rounds every acyclic walk has ended; pointers still
    open belong to cycles (or lead into one).
    """
    parents = run_parents(runs)
    known = parents.select(F.col("run_id").alias("parent"), F.lit(True).alias("_known"))
    start = parents.join(known, "parent", "left").select(
        "run_id",
        F.when(F.col("parent").isNull() | F.col("_known").isNull(), F.col("run_id"))
        .otherwise(F.col("parent")).alias("target"),
        F.when(F.col("parent").isNull() | F.col("_known").isNull(), F.lit(0))
        .otherwise(F.lit(1)).cast("bigint").alias("hops"),
        (F.col("parent").isNull() | F.col("_known").isNull()).alias("done"),
        (F.col("parent").isNotNull() & F.col("_known").isNull()).alias("broken"))
    state = saved(start, "ancestry")
    total = state.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 2
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col("run_id").alias("target"), F.col("target").alias("t2"),
                           F.col("hops").alias("h2"), F.col("done").alias("d2"),
                           F.col("broken").alias("b2"))
        open_ = state.where(~F.col("done")).join(nxt, "target").select(
            "run_id", F.col("t2").alias("target"), (F.col("hops") + F.col("h2")).alias("hops"),
            F.col("d2").alias("done"), F.col("b2").alias("broken"))
        before, state = state, saved(state.where(F.col("done")).unionByName(open_), "ancestry")
        discard(before)
    cyclic = ~F.col("done")
    return state.select(
        "run_id",
        F.when(cyclic, F.lit(None)).otherwise(F.col("target")).cast("string").alias("root_run_id"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("hops")).cast("int").alias("depth"),
        (cyclic | F.col("broken")).alias("broken_chain"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph by min-label propagation.

    ``nodes``: ``node`` (every node, labelled by itself first); ``edges``:
    ``(node, hub)`` pairs. Each round every hub takes the smallest label of its
    nodes, every node the smallest label of its hubs, and then the label of its
    label (pointer jumping: a label is a node of the same component, so this only
    shortens chains). Rounds go on until no label changes. Path-like components
    need about log2 of their diameter rounds instead of one per hop. Returns
    ``node`` and ``label`` = smallest node of its component.
    """
    edges = saved(edges.select("node", "hub").distinct(), "components")
    labels = saved(nodes.select("node", F.col("node").alias("label")).distinct(), "components")
    while True:
        hub_label = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hl"))
        offered = edges.join(hub_label, "hub").groupBy("node").agg(F.min("hl").alias("offer"))
        proposed = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce("offer", F.col("label"))).alias("label"))
        jumped = proposed.join(
            proposed.select(F.col("node").alias("label"), F.col("label").alias("_via")),
            "label", "left")
        best = F.least(F.col("label"), F.coalesce("_via", F.col("label")))
        updated = saved(jumped.select("node", best.alias("label"),
                                      (best < F.col("_old")).alias("_changed")), "components")
        discard(labels)
        if updated.where("_changed").isEmpty():
            discard(edges)
            return updated.drop("_changed")
        labels = updated.select("node", "label")
        labels.saved_at = updated.saved_at


def lineage_components(model_names: DataFrame, dataset_links: DataFrame,
                       table_links: DataFrame) -> DataFrame:
    """Models grouped by shared training datasets or feature tables.

    ``dataset_links``: (model_name, dataset_name, digest); ``table_links``:
    (model_name, table_name). Returns model_name, component_id (smallest
    name in its component) and component_size.
    """
    hubs = dataset_links.where(F.col("dataset_name").isNotNull() & F.col("digest").isNotNull()) \
        .select(F.col("model_name").alias("node"),
                F.to_json(F.array(F.lit("dataset"), "dataset_name", "digest")).alias("hub")) \
        .unionByName(table_links.where(F.col("table_name").isNotNull()).select(
            F.col("model_name").alias("node"),
            F.to_json(F.array(F.lit("table"), "table_name")).alias("hub")))
    nodes = model_names.select(F.col("name").alias("node")).distinct()
    edges = hubs.join(nodes, "node", "left_semi")
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("model_name"), F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint"))
