"""Near-duplicate embeddings, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random direction.
Vectors close to a split go to both sides, so near neighbours rarely part, and what one
tree separates another one keeps together. Vectors are compared only within leaves; a
pair that shares several leaves counts in the first of them.

Vectors of each length have a forest of their own, fitted on a bounded sample of
``SAMPLE`` of them; all vectors pass through. Equal vectors go through as one, with
their number as weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.llm.blocks import compared, pair_blocks, roots
from regaudit.operators.graphs import connected_components
from regaudit.session import saved

THRESHOLD = 0.93
TREES = 6
LEAF = 500  # vectors that a leaf holds on average, all labels together
OVERLAP = 0.03  # how far beyond a split a vector still goes to both sides
SAMPLE = 20_000
BLOCK = 2_000


def fit_forest(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 7
               ) -> tuple[np.ndarray, np.ndarray]:
    """Directions (tree, level, dimension) and thresholds (tree, node) of all splits.

    All nodes of a level share the level's direction; thresholds are medians of the
    sample in each node. A node is numbered by its path: children of i are 2i+1, 2i+2.
    """
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((trees, (1 << depth) - 1))
    for t in range(trees):
        node = np.zeros(len(sample), int)
        for level in range(depth):
            height = sample @ directions[t, level]
            for i in np.unique(node):
                thresholds[t, i] = np.median(height[node == i])
            node = 2 * node + 1 + (height > thresholds[t, node])
    return directions, thresholds


def leaves_of(vectors: np.ndarray, forest: tuple[np.ndarray, np.ndarray], overlap: float = OVERLAP
              ) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs, sorted by row and leaf; a leaf's number tells its tree."""
    directions, thresholds = forest
    rows, leaves = [], []
    for t in range(len(directions)):
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), int)
        for direction in directions[t]:
            height = (vectors @ direction)[row] - thresholds[t, node]
            low, high = height <= overlap, height > -overlap
            row, node = np.concatenate([row[low], row[high]]), \
                np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        rows.append(row)
        leaves.append(node * len(directions) + t)
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def unit(column: pa.Array) -> np.ndarray:
    """The vectors at length 1. Scaled first, as squares of huge or tiny components leave the range."""
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(float)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links_in_leaf(group: pa.Table, threshold: float) -> pa.Table:
    """For each linked vector: links first found here, and the first vector reached here."""
    vectors = np.stack(group["unit"].to_numpy())
    links = (vectors @ vectors.T >= threshold) & compared(group["own"].to_numpy())
    some = np.flatnonzero(links.any(axis=1))
    links, ids = links[np.ix_(some, some)], group["vec_id"].to_numpy()[some]
    leaf = group["leaf"][0].as_py()
    earlier = [x[x < leaf] for x in (group["leaves"][int(i)].values.to_numpy() for i in some)]
    known, place = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_inverse=True)
    held = np.zeros((len(some), len(known)), np.float32)
    held[np.repeat(np.arange(len(some)), [len(x) for x in earlier]), place] = 1
    fresh = links & (held @ held.T == 0)
    return pa.table({"node": ids, "hub": ids[roots(links)] if len(ids) else ids,
                     "found": fresh @ group["weight"].to_numpy()[some]})


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of equal label and length whose cosine is at least ``threshold``.

    ``vectors``: vec_id, embedding and label. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest
    vec_id reachable over links). Vectors without a label, null or zero vectors and
    those with a null or non-finite component link with nothing. Rows with a null
    ``vec_id`` are left out.
    """
    all_rows = vectors.select("vec_id", "embedding", "label").where("vec_id is not null")
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x:
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sound = all_rows.where(usable)
    equal = saved(sound.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight")), "vectors")
    sizes = equal.groupBy(F.size("embedding").alias("size")).count().collect()  # one row per length
    if not sizes:
        return all_rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("vec_id").alias("component_id"))
    forests = {}
    for size, count in sizes:
        depth = max(0, math.ceil(math.log2(count / LEAF)))
        if depth:
            sample = equal.where(F.size("embedding") == size).select("embedding") \
                .orderBy(F.xxhash64("first")).limit(SAMPLE).toArrow()
            forests[size] = fit_forest(unit(sample["embedding"]), depth)
        else:  # a single leaf holds them all
            forests[size] = fit_forest(np.empty((0, size)), 0, trees=1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for every_size in batches:
            lengths = pc.list_value_length(every_size["embedding"])
            for size in pc.unique(lengths).to_pylist():
                batch = every_size.filter(pc.equal(lengths, size))
                own = unit(batch["embedding"])
                row, leaf = leaves_of(own, forests[size])
                every = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(len(own) + 1)), pa.int32()), pa.array(leaf))
                for at in range(0, len(row), 4096):
                    part = row[at:at + 4096]
                    yield pa.RecordBatch.from_arrays([
                        batch["first"].take(pa.array(part)), batch["label"].take(pa.array(part)),
                        batch["weight"].take(pa.array(part)), pa.array(np.full(len(part), size, np.int32)),
                        pa.array(leaf[at:at + 4096]), every.take(pa.array(part)),
                        pa.FixedSizeListArray.from_arrays(
                            pa.array(own[part].ravel()), size).cast(pa.list_(pa.float64()))],
                        ["vec_id", "label", "weight", "size", "leaf", "leaves", "unit"])

    kind = equal.schema["label"].dataType.simpleString()
    in_leaves = equal.select("first", "label", "weight", "embedding").mapInArrow(
        placed, f"vec_id long, label {kind}, weight long, size int, leaf long, leaves array<long>, "
                "unit array<double>").withColumn("one", F.lit(1))
    found = saved(pair_blocks(in_leaves, ["size", "leaf", "label"], "vec_id", "one", BLOCK)
                  .groupBy("size", "leaf", "label", "left", "right").applyInArrow(
                      lambda group: _links_in_leaf(group, threshold),
                      "node long, hub long, found long"), "vectors")
    groups = connected_components(found.select("node"), found)
    of_first = equal.join(found.groupBy(F.col("node").alias("first")).agg(F.sum("found").alias("found")),
                          "first", "left") \
        .join(groups.select(F.col("node").alias("first"), F.col("label").alias("component")),
              "first", "left").select(
            "label", "embedding", (F.coalesce("found", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"))
    return sound.join(of_first, ["label", "embedding"]).select("vec_id", "n_links", "component_id") \
        .unionByName(all_rows.where(~F.coalesce(usable, F.lit(False))).select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_report(vectors: DataFrame) -> DataFrame:
    """Links and components of all vectors; one vector of each component is kept."""
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
