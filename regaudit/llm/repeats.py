"""Removal of long passages that an earlier document already holds.

Recompression finds them. Rounds replace neighbouring symbols of a text by one new
symbol: first words that stand twice in a row, then pairs, split by one bit of their
names. A symbol's name is a hash of its parts, so it is the same in all texts without any
exchange between them. Each round depends only on direct neighbours, so equal passages
get equal symbols except near their ends: after ``PAIR_ROUNDS`` rounds at most
``MARGIN`` words from each end.

Every window of 50 words therefore has symbols in its middle that all its copies share.
A symbol that starts there, named together with the ``MARGIN`` words on each side of its
start, is an anchor; the window still holds all of those words. The anchor with the
smallest name stands for the window. Only windows whose anchor occurs in several texts
are verified, by a 96-bit hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regaudit.llm.tokens import mix, text_slices, token_hashes
from regaudit.session import saved

WINDOW = 50
PAIR_ROUNDS = 2
# A doubled word, then a symbol of up to 2 and 4 words, may differ at each end.
MARGIN = 2 + 2 + 4
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def joined(names: np.ndarray, lengths: np.ndarray, merge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces each symbol marked in ``merge`` and the one behind it by a new symbol."""
    at = np.flatnonzero(merge)
    names, lengths = names.copy(), lengths.copy()
    names[at] = mix(names[at] * np.uint64(3) + mix(names[at + 1]))
    lengths[at] += lengths[at + 1]
    keep = np.ones(len(names), bool)
    keep[at + 1] = False
    return names[keep], lengths[keep]


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names and lengths, in words, of a text's symbols after all rounds."""
    names, lengths = words, np.ones(len(words), np.int64)
    same = np.concatenate([[False], names[1:] == names[:-1], [False, False]])
    # exactly two equal words; longer runs stay as they are
    names, lengths = joined(names, lengths, same[1:-1] & ~same[:-2] & ~same[2:])
    for bit in range(PAIR_ROUNDS):
        right = (names >> np.uint64(bit)) & np.uint64(1) == 1
        names, lengths = joined(names, lengths, np.append(~right[:-1] & right[1:], False))
    return names, lengths


def rolled(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, from running sums modulo 2**64."""
    powers = np.full(len(words), base, np.uint64)
    inverse = np.full(len(words), pow(base, -1, 1 << 64), np.uint64)
    powers[:1] = inverse[:1] = 1
    sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(inverse)))
    n = len(words) - size + 1
    return mix((sums[size:] - sums[:n]) * np.cumprod(powers)[:n])


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def window_anchors(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """For each window of a text, the smallest name of an anchor in its middle."""
    names, lengths = symbols(words)
    starts = np.cumsum(lengths) - lengths
    inner = (starts >= MARGIN) & (starts < len(words) - MARGIN)
    at = starts[inner] - MARGIN
    anchors = np.full(len(words) - 2 * MARGIN, np.iinfo(np.uint64).max, np.uint64)
    anchors[at] = mix(rolled(words, 2 * MARGIN + 1, BASES[0])[at] + names[inner])
    return smallest(anchors, size - 2 * MARGIN)


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int = WINDOW
                  ) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit hash of the words of the windows at ``starts``."""
    first = rolled(words, size, BASES[0])[starts]
    second = rolled(mix(words + np.uint64(1)), size, BASES[1])[starts]
    return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The hashed words of each text; null texts have none."""
    for _, _, data, bounds in text_slices(column):
        hashes, starts = token_hashes(data, bounds)
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            yield hashes[a:b]


def _outlines(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_id, same1, same2, anchors) of texts that hold a window; same1 and same2
    tell whether two texts have the same words."""
    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, int(mix(w + np.arange(len(w), dtype=np.uint64)).sum()),
                     int(mix(w ^ mix(np.arange(len(w), dtype=np.uint64))).sum()),
                     np.unique(window_anchors(w, size)).view(np.int64))
                    for i, w in enumerate(text_words(batch.column(2))) if len(w) >= size]
            at = pa.array([r[0] for r in rows], pa.int64())
            number = lambda i: pa.array(np.array([r[i] for r in rows], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(1).take(at), number(1), number(2),
                pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                ["doc_id", "text_id", "same1", "same2", "anchors"])

    return texts.mapInArrow(outlined, "doc_id long, text_id long, same1 long, same2 long, anchors array<long>")


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_id, start, n, known, h1, h2): windows whose anchor is among the text's ``shared``.

    Of windows that are equal within a batch only those of the smallest doc_id go on with
    their hash. The others are ``known`` to repeat; ``n`` of them in a row make one row.
    Equal windows of one text that touch or overlap also make one row, with ``n`` from the
    first to the last: together they cover all words between. Neither a passage in a large
    part of all texts nor a text that says the same over and over sends many rows to one task.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, h1, h2 = [], [], [], []
            for i, words in enumerate(text_words(batch.column(2))):
                at = np.flatnonzero(np.isin(window_anchors(words, size).view(np.int64),
                                            batch.column(3)[i].values.to_numpy()))
                for column, values in zip((rows, starts, h1, h2), (
                        np.full(len(at), i), at, *window_hashes(words, at, size))):
                    column.append(values)
            if not rows:
                continue
            rows, starts, h1, h2 = map(np.concatenate, (rows, starts, h1, h2))
            docs = batch.column(0).to_numpy()[rows]
            order = np.lexsort((docs, h2, h1))
            new = np.append(True, (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0))[:len(order)]
            known = np.empty(len(docs), bool)
            known[order] = docs[order] > docs[order][new][np.cumsum(new) - 1]
            alone = order[~known[order]]
            first = np.append(True, (np.diff(h1[alone]) != 0) | (np.diff(h2[alone]) != 0) |
                              (np.diff(rows[alone]) != 0) | (np.diff(starts[alone]) > size))[:len(alone)]
            last = np.append(first[1:], True)[:len(alone)]
            follows = known[1:] & known[:-1] & (rows[1:] == rows[:-1]) & (np.diff(starts) == 1)
            runs = known & ~np.append(False, follows)[:len(docs)], known & ~np.append(follows, False)[:len(docs)]
            begin, end = (np.concatenate([alone[x], np.flatnonzero(y)]) for x, y in zip((first, last), runs))
            # Known windows need no partner; keys of their own spread them over all tasks.
            h1[known], h2[known] = mix(h1[known].view(np.uint64) + mix(docs[known].view(np.uint64))).view(np.int64), 0
            yield pa.RecordBatch.from_arrays([
                pa.array(docs[begin]), batch.column(1).take(pa.array(rows[begin])), pa.array(starts[begin].astype(np.int32)),
                pa.array((starts[end] - starts[begin] + 1).astype(np.int32)), pa.array(known[begin]),
                pa.array(h1[begin]), pa.array(h2[begin])], ["doc_id", "text_id", "start", "n", "known", "h1", "h2"])

    return texts.select("doc_id", "text_id", "text", "shared").mapInArrow(
        hashed, "doc_id long, text_id long, start int, n int, known boolean, h1 long, h2 int")


def repeated_windows(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text_id, starts, copy): windows that also start in a document with a smaller doc_id.

    ``starts`` holds (start, n): such windows cover all words from the first word of window
    ``start`` to the last word of window ``start + n - 1``.
    ``copy`` marks texts whose words all equal those of such a document; ``starts`` is
    null for them.
    """
    outlines = saved(_outlines(texts, size), "repeats")
    same = outlines.groupBy("same1", "same2").agg(F.min("doc_id").alias("first"))
    row = ["doc_id", "text_id"]
    copies = outlines.select(*row, "same1", "same2").join(same, ["same1", "same2"]) \
        .where("doc_id > first").select(*row)
    own = outlines.join(copies, row, "left_anti").select(*row, F.explode("anchors").alias("anchor"))
    several = own.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")) \
        .where("a < b").select("anchor")
    shared = own.join(several, "anchor").groupBy(*row).agg(F.collect_set("anchor").alias("shared"))
    first = F.min(F.when(~F.col("known"), F.col("doc_id"))).over(Window.partitionBy("h1", "h2"))
    later = _windows(texts.join(shared, row), size).withColumn("first", first) \
        .where("known or doc_id > first")
    return later.groupBy(*row).agg(F.collect_list(F.struct("start", "n")).alias("starts")) \
        .withColumn("copy", F.lit(False)) \
        .unionByName(copies.distinct().withColumn("copy", F.lit(True)), allowMissingColumns=True)


def remove_repeats(texts: DataFrame, size: int = WINDOW) -> DataFrame:
    """Texts without the words that repeated windows cover.

    Words end at white space and keep their case. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space. Texts of fewer than
    ``size`` words, and null texts, which have no words, lose nothing. Rows with a null
    ``doc_id`` are left out. Rows that repeat a doc_id are texts of their own, but not
    compared with each other.
    """
    texts = texts.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text") \
        .where("doc_id is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, copy in zip(*(batch.column(i) for i in (1, 2, 3))):
                # Words end at the same six characters as in the hashes; a plain split of
                # bytes knows just those.
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at, n = (starts.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(covered, at, 1)
                    np.subtract.at(covered, at + n - 1 + size, 1)
                gone = np.cumsum(covered)[:-1] > 0 if not copy.as_py() else np.ones(len(words), bool)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(words if not gone.any() else
                                      [w for w, g in zip(words, gone.tolist()) if not g]).decode())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(repeated_windows(texts, size), ["doc_id", "text_id"], "left") \
        .select("doc_id", "text", "starts", "copy") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeat_report(texts: DataFrame) -> DataFrame:
    """How many words of each text repeat earlier documents, and a digest of the others."""
    return remove_repeats(texts).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
