"""Periodic runs: stretches of a text that repeat one sequence of words over and over.

A run of period q is a stretch in which words q apart are identical. It counts if it has
at least ``LEAST_WORDS`` words and holds its period twice, and it always reaches as far as
the period does.

1. Recursive frequency splitting: in a segment of n words a run repeats each of its words
   within n/2 words, as its period is no longer than that. A word without an equal one that
   near is too rare to belong to any run and splits the segment. The parts are shorter, so
   more words become too rare there; this goes on until nothing changes.
2. Lag scan: the segments that are left are laid end to end, with marks between them. For
   each lag p only every p-th word is compared with the one p words on, since a run of that
   period always holds such a word. From each match the run is followed both ways.

A period is noticed at most once for each run: multiples of a period lead to the same
stretch, and the smallest one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.llm.tokens import mix, text_slices, token_hashes

LEAST_WORDS = 12
DEPTH = 100  # splits below one another; text made to split word by word is scanned from there on
STEPS = 8  # runs are followed in steps of up to 2**STEPS words


def neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the last equal word before and the next one after each word."""
    order = np.argsort(words, kind="stable")
    same = words[order][1:] == words[order][:-1]
    before = np.full(len(words), -len(words) - 1)
    after = np.full(len(words), 2 * len(words) + 1)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def periodic_segments(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end) of the segments that may hold runs, split at words that are too rare.

    ``bounds`` are the limits of the texts, which are segments at first.
    """
    before, after = neighbours(words)
    segments = np.stack([bounds[:-1], bounds[1:]], axis=1)
    for _ in range(DEPTH):
        segments = segments[segments[:, 1] - segments[:, 0] >= least]
        sizes = segments[:, 1] - segments[:, 0]
        start, half = np.repeat(segments[:, 0], sizes), np.repeat(sizes // 2, sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start
        near = (before[at] >= np.maximum(start, at - half)) \
            | (after[at] < np.minimum(np.repeat(segments[:, 1], sizes), at + half + 1))
        if near.all():
            break
        # each segment ends at its own end and at every rare word; the next begins behind it
        own = np.append(near, False)[:-1]
        first = np.append(True, start[1:] != start[:-1]) if len(start) else own
        begins = own & (first | ~np.append(False, own[:-1]))
        last = np.append(first[1:], True) if len(start) else own
        ends = own & (last | ~np.append(own[1:], False))
        segments = np.stack([at[begins], at[ends] + 1], axis=1)
    return segments


def agreeing(grams: list[np.ndarray], a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, at most ``most``.

    ``step`` is 1 to go forward, the words themselves included, or -1 to go back from the
    words before. ``grams`` holds the hashes of 1, 2, 4 ... consecutive words.
    """
    done = np.zeros(len(a), np.int64)
    for level in range(len(grams) - 1, -1, -1):
        size, names = 1 << level, grams[level]
        open_ = np.flatnonzero(done < most)
        while len(open_):
            shift = done[open_] if step > 0 else -done[open_] - size
            left, right = a[open_] + shift, b[open_] + shift
            inside = (left >= 0) & (right + size <= len(grams[0]))
            same = inside & (names[np.where(inside, left, 0)] == names[np.where(inside, right, 0)])
            open_ = open_[same]
            done[open_] += size
            open_ = open_[done[open_] < most[open_]] if level == len(grams) - 1 else open_[:0]
    return np.minimum(done, most)


def runs_of(words: np.ndarray, longest: int, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of all runs in ``words``, none of them longer than ``longest``."""
    grams = [words]
    for level in range(STEPS):
        last, size = grams[-1], 1 << level
        grams.append(np.append(mix(last[:-size] * np.uint64(3) + last[size:]), last[-size:])
                     if size < len(last) else last)
    found = np.empty((0, 3), np.int64)
    cover_end, cover_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    low = 1
    while low <= longest // 2:
        high = min(2 * low, longest // 2 + 1)
        hits = []
        for p in range(low, high):
            grid = words[::p]
            hits.append(np.flatnonzero(grid[1:] == grid[:-1]) * p)
        lag = np.repeat(np.arange(low, high), [len(h) for h in hits])
        at = np.concatenate(hits)
        # within a run that is known, a multiple of its period leads to the same run
        new = (cover_end[at] <= at + lag) | (lag % cover_period[at] != 0)
        at, lag = at[new], lag[new]
        ahead = agreeing(grams, at, at + lag, lag, 1)
        behind = agreeing(grams, at, at + lag, lag, -1)
        # a run that reaches the next compared word goes on there
        joined = np.append(False, (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + lag[1:])
                           & (ahead[:-1] == lag[:-1])) if len(at) else np.zeros(0, bool)
        begin = np.flatnonzero(~joined)
        end = np.append(begin[1:], len(at))[:len(begin)] - 1
        runs = np.stack([at[begin] - behind[begin], at[end] + ahead[end] + lag[end], lag[begin]], axis=1)
        length = runs[:, 1] - runs[:, 0]
        # where a neighbouring match was left out above, the whole run is known
        beyond = np.minimum(at[end] + 2 * lag[end], len(words) - 1)
        known = (behind[begin] == lag[begin]) | (ahead[end] == lag[end]) & (beyond == at[end] + 2 * lag[end]) \
            & (words[beyond] == words[beyond - lag[end]])
        runs = runs[(length >= least) & (length >= 2 * runs[:, 2]) & ~known]
        found = smallest_periods(np.concatenate([found, runs]))
        for start, stop, period in runs[np.argsort(runs[:, 1] - runs[:, 0], kind="stable")].tolist():
            if stop > cover_end[start]:
                cover_end[start:stop], cover_period[start:stop] = stop, period
        low = high
    return found


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of the runs of several texts; ``words`` are hashes of all words."""
    segments = periodic_segments(words, bounds, least)
    sizes = segments[:, 1] - segments[:, 0]
    if not len(sizes):
        return np.empty((0, 3), np.int64)
    # one mark behind each segment, unlike any word and any other mark
    marks = np.cumsum(sizes + 1) - 1
    laid = np.empty(sizes.sum() + len(sizes), np.uint64)
    laid[marks] = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64)) ^ np.uint64(0x5851F42D4C957F2D)
    place = np.repeat(segments[:, 0] - (marks - sizes), sizes + 1) + np.arange(len(laid))
    real = np.ones(len(laid), bool)
    real[marks] = False
    laid[real] = words[place[real]]
    runs = runs_of(laid, int(sizes.max()), least)
    moved = place[runs[:, 0]] - runs[:, 0]
    runs[:, :2] += moved[:, None]
    return runs


def find_runs(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    Words end at white space and count as they are written. Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (start, length, period in words, from 0; by start and
    then period) and ``collapsed``: the words, joined by one space, that no run holds after
    its first period. Null and empty texts have no words and no runs; null and repeated ids
    change nothing. ``least`` is the smallest length of a run.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bytes_ in text_slices(batch.column(1)):
                words, bounds = token_hashes(data, bytes_)
                runs = text_runs(words, bounds, least)
                owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(gone, runs[:, 1], 1)
                gone = np.cumsum(gone)[:-1] > 0
                offsets = np.searchsorted(owner, np.arange(b - a + 1))
                values = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (runs[:, 0] - bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2])],
                    fields=list(run))
                # the plain split of bytes knows the same six kinds of white space as the hashes
                kept = [b" ".join(w for w, g in zip(data[s:e].tobytes().split(), gone[i:j].tolist()) if not g)
                        .decode() for s, e, i, j in zip(bytes_, bytes_[1:], bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                 "collapsed string")


def run_report(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per text the number of runs, its longest one and digests of all runs and of what is left.

    ``exponent_milli`` is how often the longest run holds its period, in thousandths. Of equally
    long runs the first counts, then the one with the smallest period. Texts without a run have
    nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return find_runs(texts, least).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
