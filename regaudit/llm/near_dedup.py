"""Near-duplicate texts: MinHash signatures joined through an inverted index.

A text is the set of its word shingles. Its MinHash signature has ``COORDINATES``
numbers; two texts agree in a coordinate with the probability of their similarity.

1. Texts are posted under pairs of a coordinate and its value. Candidates must agree in a
   number of coordinates that follows from the similarity asked for (``matches_for``), so
   they already meet among the first COORDINATES - matches + 1 of them (the prefix) and
   later coordinates need no postings. The texts of a long posting list are compared with
   its first one. If many are left, the list is cut by a further coordinate in which its
   texts agree, which skips texts that share just one frequent shingle.
2. Within a list, agreeing coordinates are counted and candidates joined into groups.
3. Within a candidate group the full shingle sets are compared. Only these exact
   similarities make links.

Texts with equal sets go through all steps as one. No step holds a whole group of any
size in one task: lists and groups are compared in blocks. Only connections are asked for,
so texts that are known to be connected are not compared again across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.llm.blocks import compared, largest_parts, open_blocks, roots, single_blocks
from regaudit.llm.tokens import LOWER, mix, text_slices, token_hashes
from regaudit.operators.graphs import connected_components
from regaudit.session import saved

COORDINATES = 32
MOST_MATCHES = 20
MISSED = 0.001  # the most pairs lost among those exactly at the similarity asked for
LONG_LIST = 1_000
BLOCK = 2_000
BLOCK_SHINGLES = 1_000_000
LEAST_WEIGHT = 1_000  # shingles a text counts for at least, as comparing also takes memory for each pair
SALTS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def matches_for(percent: int) -> int:
    """In how many coordinates candidates must agree to lose at most ``MISSED`` of the pairs.

    Agreeing coordinates follow the binomial law. Two is the least, as long posting lists
    are cut by a second coordinate; below 26 hundredths more pairs than ``MISSED`` are lost.
    """
    same = percent / 100
    lost = lambda matches: sum(comb(COORDINATES, k) * same ** k * (1 - same) ** (COORDINATES - k)
                               for k in range(matches))
    return next((m for m in range(MOST_MATCHES, 2, -1) if lost(m) <= MISSED), 2)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A text of fewer words than a shingle has one shingle, the whole of it.
    """
    for _, _, data, bounds in text_slices(column):
        hashes, starts = token_hashes(LOWER[data], bounds)
        total = mix(hashes + np.uint64(words))
        for i in range(1, min(words, len(hashes))):
            total[:len(hashes) - i] = mix(total[:len(hashes) - i] * np.uint64(3) + hashes[i:])
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            if b - a >= words:
                yield np.unique(total[a:b - words + 1])
            else:  # the number of words keeps short texts apart from shingles
                yield mix(np.array([hash_sequence(hashes[a:b])], np.uint64)) if b > a else total[:0]


def hash_sequence(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * 0x9E3779B97F4A7C15 + h) % (1 << 64)
    return value


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash, cut to 32 bits."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at:at + (1 << 14), None]
        smallest = np.minimum(smallest, ((part ^ (part >> np.uint64(29))) * SALTS).min(axis=0))
    return (smallest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set1, set2, signature): set1 and set2 identify the whole set."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(s.sum()) if len(s) else 0, int(np.bitwise_xor.reduce(mix(s))),
                     signature(s)) for s in shingle_sets(batch.column(1), words)]
            signed_ = lambda i: pa.array(np.array([r[i] for r in rows], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), signed_(0), signed_(1), signed_(2),
                pa.array([r[3] for r in rows], pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set1", "set2", "signature"])

    return texts.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, set1 long, set2 long, signature array<int>")


def candidate_lists(signed: DataFrame, matches: int) -> tuple[DataFrame, DataFrame | None]:
    """(list, node, at, label): posting lists whose texts are still to be compared; and the links found so far.

    ``at`` is the first coordinate in which the texts of a list agree; texts of a list with the
    same ``label`` are known to be in one candidate group. The texts of a long list are compared with
    its first one. If many are left unconnected, the list is cut by the next coordinate in which
    its texts agree.
    """
    entry = lambda x, i: F.struct(i.alias("at"), F.xxhash64(i, x).alias("list"))
    lists = signed.select("node", F.explode(F.slice(F.transform("signature", entry), 1, COORDINATES - matches + 1))
                          .alias("p")).select("p.list", "node", "p.at", F.col("p.at").alias("last"))
    agreeing = F.aggregate(F.zip_with("signature", "_first", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    ready, links = [], None
    for depth in range(2, matches + 2):
        sizes = lists.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub")).where("n > 1")
        lists = saved(lists.join(sizes, "list"), "lists")
        ready.append(lists.where(f"n <= {LONG_LIST}").select("list", "node", "at", F.col("node").alias("label")))
        long = lists.where(f"n > {LONG_LIST}")
        if long.isEmpty():
            break
        firsts = long.select("list", "hub").distinct().join(
            signed.select(F.col("node").alias("hub"), F.col("signature").alias("_first")), "hub").drop("hub")
        near = long.join(signed.select("node", "signature"), "node").join(firsts, "list") \
            .where(agreeing >= matches).select("node", "hub").distinct()
        links = saved(near if links is None else links.unionByName(near), "candidates")
        labels = connected_components(links.select("node"), links)
        labelled = long.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_ = largest_parts(labelled.withColumn("one", F.lit(1)), ["list"], "one")
        cut = F.col("outside") > LONG_LIST  # never so after as many coordinates as candidates agree in
        ready.append(labelled.join(open_.where(~cut), "list", "left_semi").select("list", "node", "at", "label"))
        # The next coordinate in which such texts agree lies within one more than before.
        lists = long.join(open_.where(cut), "list", "left_semi").join(signed.select("node", "signature"), "node") \
            .select("node", "at", F.explode(F.slice(F.transform("signature", lambda x, i: F.struct(
                i.alias("last"), F.xxhash64("list", i, x).alias("list"))), F.col("last") + 2,
                F.lit(COORDINATES - matches + depth - 1) - F.col("last"))).alias("p")) \
            .select("p.list", "node", "at", "p.last")
    return reduce(DataFrame.unionByName, ready), links


def _candidates(group: pa.Table, matches: int) -> pa.Table:
    own = np.stack(group["signature"].to_numpy())
    agree, at = np.zeros((len(own), len(own)), np.uint8), group["at"][0].as_py()
    for column in own.T:
        agree += column[:, None] == column[None, :]
    links = (agree >= matches) & compared(group["own"].to_numpy())
    for column in own.T[:at]:  # a pair that agrees earlier is linked in an earlier list
        links &= column[:, None] != column[None, :]
    return _linked(group, links)


def _linked(group: pa.Table, links: np.ndarray) -> pa.Table:
    """Each linked text with the first one it reaches: a few rows, not all pairs."""
    some, ids = links.any(axis=1), group["node"].to_numpy()
    return pa.table({"node": ids[some], "hub": ids[roots(links)][some]})


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections."""
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(every)) > 1
    column = (np.cumsum(shared) - 1)[place]
    row, column = row[shared[place]], column[shared[place]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        common += held @ held.T
    return common


def link_texts(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a similarity of at least ``percent`` hundredths.

    Words end at white space; A-Z count as lower case. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable over
    links. Null and empty texts have no shingles and link with nothing. Rows with a null
    ``doc_id`` are left out. Rows that repeat a doc_id are texts of their own.
    """
    texts = texts.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    matches = matches_for(percent)
    signed = saved(signatures(texts, words), "signatures")
    sets = ["n_shingles", "set1", "set2"]
    first = saved(signed.where("n_shingles > 0").groupBy(*sets).agg(
        F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
        .withColumn("node", F.xxhash64(*sets)), "sets")
    one = first.select("node", "signature")
    lists, known = candidate_lists(one, matches)
    candidates = open_blocks(lists.withColumn("one", F.lit(1)), ["list"], "node", "one", BLOCK) \
        .select("node", "list", "at", "own", "left", "right").join(one, "node") \
        .groupBy("list", "left", "right").applyInArrow(
            lambda group: _candidates(group, matches), "node long, hub long")
    candidates = saved((candidates if known is None else candidates.unionByName(known)).distinct(), "candidates")
    groups = connected_components(candidates.select("node"), candidates)

    def verified(group: pa.Table) -> pa.Table:
        own = list(shingle_sets(group["text"].combine_chunks(), words))
        # another text under the same doc_id isn't the one that is compared here
        meant = [i for i, (s, total) in enumerate(zip(own, group["set1"].to_numpy().view(np.uint64)))
                 if s.sum() == total]
        group, own = group.take(pa.array(meant, pa.int64())), [own[i] for i in meant]
        size = np.array([len(s) for s in own])
        links = compared(group["own"].to_numpy())
        for row, common in enumerate(common_shingles(own)):
            common = common.astype(np.int64)
            links[row] &= 100 * common >= percent * (size[row] + size - common)
        return _linked(group, links)

    def compare(blocks: DataFrame) -> DataFrame:
        return saved(blocks.join(texts, "doc_id").groupBy("group", "left", "right")
                     .applyInArrow(verified, "node long, hub long").distinct(), "links")

    members = groups.select("node", F.col("label").alias("group")).join(first.select(
        "node", "set1", F.col("first").alias("doc_id"),
        F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")), "node")
    blocks = saved(single_blocks(members, ["group"], "node", "weight", BLOCK_SHINGLES), "blocks")
    links = compare(blocks)
    labels = connected_components(links.select("node"), links)
    several = blocks.where("blocks > 1")
    if not several.isEmpty():
        rest = several.select(*members.columns).distinct().join(labels, "node", "left") \
            .withColumn("label", F.coalesce("label", "node"))
        more = compare(open_blocks(rest, ["group"], "node", "weight", BLOCK_SHINGLES))
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = connected_components(links.select("node"), links)
    linked = labels.join(first.select("node", "first"), "node")
    smallest = linked.groupBy("label").agg(F.min("first").alias("component"))
    components = linked.join(smallest, "label").select("node", "component")
    named = first.select(*sets, "first", "node").join(components, "node", "left") \
        .select(*sets, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *sets).join(named, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_report(texts: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """The groups of all texts; one text of each group is kept."""
    return link_texts(texts, words, percent).withColumn("kept", F.col("doc_id") == F.col("component_id"))
