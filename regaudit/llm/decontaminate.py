"""Benchmark passages in training texts, found with an Aho-Corasick automaton.

Texts and benchmark items are normalised alike: A-Z become lower case and words are
runs of digits, letters and anything beyond ASCII. Every ten consecutive words of an
item form a window; a shorter item is one window. Word places map back to characters of
the original text.

One automaton scans each text once, however many items there are. It need not hold all
windows, which overlap: an item is cut into pieces of half a window, and every window
holds a whole piece. Where a piece occurs, the words around it are compared with the item.
Short items, and those that repeat a piece, are held window by window.

The automaton travels to the executors, so its size is bounded: items are taken in blocks
of at most ``BLOCK_BYTES`` of text, about 60 times as much in memory, and all texts are
scanned for one block after the other. A usual benchmark is a single block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.session import saved

WINDOW = 10
BLOCK_BYTES = 2 << 20
# Bytes of words stay, A-Z become lower case, all others separate words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
               for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def spaced(text: str) -> str:
    """The words with one space around each, one character for each byte."""
    words = text.encode().translate(NORMAL).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else " "


def windows_of(text: str, size: int) -> set[str]:
    words = spaced(text)[1:-1].split(" ")
    return {f" {' '.join(words[i:i + size])} " for i in range(max(1, len(words) - size + 1))} \
        - {"  "}


def pieces_of(words: list[str], size: int) -> dict[str, int] | None:
    """Pieces of an item and their places; None if it is too short or repeats a piece."""
    step = (size + 1) // 2
    starts = range(0, len(words) - step + 1, step)
    found = {f" {' '.join(words[i:i + step])} ": i for i in starts}
    return found if len(words) >= size and len(found) == len(starts) else None


@lru_cache(maxsize=1)
def automaton_of(items: tuple[tuple[int, str], ...], size: int) -> tuple[ahocorasick.Automaton, list[list[str]]]:
    """An automaton and the words of each item.

    A pattern maps to its number of words and to (item's place in ``items``, first word); the
    first word is -1 if the pattern is a window.
    """
    holders: dict[str, list[tuple[int, int]]] = {}
    known: dict[str, str] = {}  # equal words of all items are one object
    words = [[known.setdefault(w, w) for w in spaced(text)[1:-1].split(" ")] for _, text in items]
    for row, (_, text) in enumerate(items):
        for pattern, at in (pieces_of(words[row], size) or dict.fromkeys(windows_of(text, size), -1)).items():
            holders.setdefault(pattern, []).append((row, at))
    automaton = ahocorasick.Automaton()
    for pattern, found in holders.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, found))
    automaton.make_automaton()
    return automaton, words


def matched(text: list[str], item: list[str], first: int, at: int, n: int) -> tuple[int, int]:
    """The bounds in ``text`` up to which it equals the item around ``n`` common words."""
    back = 0
    while back < min(first, at) and text[first - back - 1] == item[at - back - 1]:
        back += 1
    while first + n < len(text) and at + n < len(item) and text[first + n] == item[at + n]:
        n += 1
    return first - back, first + n


def passages(text: str, items: tuple[tuple[int, str], ...], size: int) -> tuple[int, list[dict]]:
    """The number of words and, for each item, the spans of words that its windows cover."""
    automaton, words = automaton_of(items, size)
    normal = spaced(text)
    hits = list(automaton.iter(normal)) if len(automaton) else []
    if not hits:
        return normal.count(" ") - 1, []
    own = normal[1:-1].split(" ")
    gaps = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in hits]) - 1
    spans: dict[int, list[tuple[int, int]]] = {}
    reached: dict[tuple[int, int], int] = {}
    for word, (_, (n, holders)) in zip(last.tolist(), hits):
        first = word - n + 1
        for row, at in holders:
            if at < 0:
                spans.setdefault(row, []).append((first, word + 1))
            elif reached.get((row, first - at), 0) <= first:
                a, b = matched(own, words[row], first, at, n)
                reached[row, first - at] = b
                if b - a >= size:
                    spans.setdefault(row, []).append((a, b))
    if not spans:
        return len(own), []
    places = [m.span() for m in WORD.finditer(text)]
    merged: dict[int, list[list[int]]] = {}
    for row, found in spans.items():  # equal ids are one item
        merged.setdefault(items[row][0], []).extend(map(list, found))
    return len(own), [
        {"item_id": item, "first_word": a, "last_word": b - 1, "start": places[a][0], "end": places[b - 1][1]}
        for item, found in merged.items() for a, b in joined(found)]


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Spans that overlap or touch, as one."""
    done: list[list[int]] = []
    for a, b in sorted(spans):
        if done and a <= done[-1][1]:
            done[-1][1] = max(done[-1][1], b)
        else:
            done.append([a, b])
    return done


def item_blocks(items: DataFrame, most: int = BLOCK_BYTES) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items with an id and a text, in blocks of at most ``most`` bytes or one item."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    for item, text in rows.toLocalIterator():
        if block and size + len(text.encode()) > most:
            yield tuple(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text.encode())
    yield tuple(block)


FOUND = "array<struct<item_id:long,first_word:int,last_word:int,start:int,end:int>>"


def find_passages(texts: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Benchmark passages of every text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``passages``, an array of
    (item_id, first_word, last_word, start, end): places of words from 0, and of
    characters in the original text, ``end`` being behind the last one. Null and empty
    texts have no words. Items without an id or without words match nothing; items of
    equal text are all reported. Rows that repeat a ``doc_id`` are rows of their own.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    columns = f"doc_id {kind}, text string, n_words long, passages {FOUND}"
    spans = pa.list_(pa.struct([("item_id", pa.int64()), *((c, pa.int32()) for c in (
        "first_word", "last_word", "start", "end"))]))

    def scan(rows: DataFrame, block: tuple[tuple[int, str], ...]) -> DataFrame:
        def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [passages(t.as_py() or "", block, size) for t in batch["text"]]
                before = batch["passages"].to_pylist()
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], batch["text"], pa.array([n for n, _ in found], pa.int64()),
                    pa.array([old + new for old, (_, new) in zip(before, found)], spans)],
                    ["doc_id", "text", "n_words", "passages"])

        return rows.mapInArrow(scanned, columns)

    first, *more = item_blocks(items)
    rows = scan(texts.select("doc_id", "text", F.array().cast(FOUND).alias("passages")), first)
    for block in more:  # stored in between, so that a worker holds one automaton at a time
        rows = scan(saved(rows, "passages"), block)
    return rows.drop("text")


def is_benchmark_text(text: str, items: tuple[tuple[int, str], ...], size: int) -> bool:
    """Whether a text holds a full window, or mostly consists of one shorter item.

    The ids of ``items`` are their places.
    """
    n_words, found = passages(text, items, size)
    lengths = automaton_of(items, size)[1]
    covered = Counter()
    for p in found:
        covered[p["item_id"]] += p["last_word"] - p["first_word"] + 1
    return any(len(lengths[item]) >= size or 2 * n > n_words for item, n in covered.items())


def drop_contaminated(texts: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``texts``, with all their columns, that are free of benchmark text.

    A row goes if it holds ``size`` consecutive words of an item. An item of fewer words,
    such as a one-word answer, also stands in many texts that have nothing to do with the
    benchmark: it only counts where it makes up more than half of a text's words.
    """
    def drop(texts: DataFrame, block: tuple[tuple[int, str], ...]) -> DataFrame:
        # Numbered anew, as texts of different length may share an item_id.
        block = tuple((i, text) for i, (_, text) in enumerate(block))

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([
                    not is_benchmark_text(t.as_py() or "", block, size)
                    for t in batch["text"]], pa.bool_()))

        return texts.mapInArrow(kept, texts.schema)

    first, *more = item_blocks(items)
    texts = drop(texts, first)
    for block in more:
        texts = drop(saved(texts, "passages"), block)
    return texts


def contamination_report(texts: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per text: how many words benchmark passages cover, and of which items."""
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "passages", lambda p: F.sequence(p["first_word"], p["last_word"])))))
    ids = F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string")))
    return find_passages(texts, items, size).select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"))
