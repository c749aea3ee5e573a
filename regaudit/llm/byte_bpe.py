"""Byte-level byte-pair encoding of texts, and decoding back to bytes.

The vocabulary is a public rank file: one base64 token and its rank per line. The
tokenizers library works on characters, so every byte is written as one printable
character (the byte table) and the ranks become merges over those characters.
Encoding runs over Arrow batches: a whole batch is split at once, each distinct piece
is encoded once, and every token keeps the place in its text at which it ends. Decoding maps characters back through the byte table; a character split over
several tokens is whole again once their bytes are joined.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

RANKS = "byte_bpe_multi_50k.tiktoken"
# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(lines: list[bytes]) -> list[bytes]:
    """Token bytes by rank."""
    pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merges_of(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """All merges that the ranks allow, in order.

    A rank file allows any two neighbours whose bytes together are a token, lowest
    rank first, leftmost first. The library instead ranks pairs, so each token gives
    one merge for each way to split it. Two splits of one token can only compete where
    they overlap; the one that starts further left has a right part that also begins
    the token, so it goes first.
    """
    known = set(tokens)
    return [(t[:i], t[i:]) for t in tokens if len(t) > 1 for i in sorted(
        (i for i in range(1, len(t)) if t[:i] in known and t[i:] in known),
        key=lambda i: not t.startswith(t[i:]))]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that merges within lines, each line being one piece of text.

    A line end is no byte's character, so it never merges; its id follows the ranks.
    """
    table = byte_characters()
    written = lambda token: "".join(table[b] for b in token)
    return Tokenizer(models.BPE(
        vocab={written(t): i for i, t in enumerate(tokens) if t} | {"\n": len(tokens)},
        merges=[(written(a), written(b)) for a, b in merges_of(tokens)]))


SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the split pattern tells them apart."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = "".join(regex.findall(pattern + "+", every))
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def split_starts(points: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
    """Marks the characters at which a match of ``PATTERN`` begins.

    ``points``: the code points of all texts in a row; ``doc_starts``: where texts begin.
    """
    kind = character_kinds()[points]
    space, n = kind == SPACE, len(points)
    first = np.zeros(n + 1, bool)
    first[doc_starts] = first[n] = True
    before = np.concatenate([[True], space[:-1]])
    after = np.concatenate([space[1:], [True]]) | first[1:]  # white space or the end follows
    blank = np.concatenate([[False], points[:-1] == ord(" ")])
    changes = np.concatenate([[True], kind[1:] != kind[:-1]])
    # A blank joins the word behind it; of several spaces only the last one does.
    start = np.where(space, ~before | ~after, np.where(before, ~blank, changes)) | first[:n]
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[start[quotes]]
    ahead = lambda i, k: np.where(first[np.minimum(i + 1, n)] | (first[np.minimum(i + k, n)] & (k > 1)),
                                  0, points[np.minimum(i + k, n - 1)])
    one, two = ahead(quotes, 1), ahead(quotes, 2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one * 0x110000 + two, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
    for size, at in ((2, quotes[short]), (3, quotes[long])):
        for k in range(1, size):
            start[at + k] = False
        start[(at + size)[at + size < n]] = True
    return start


class Encoder:
    """Encodes batches of texts, each distinct piece once.

    Pieces met before are kept with their ids. The vocabulary's own tokens are the
    first of them; beyond ``MEMORY`` pieces the others are forgotten.
    """

    MEMORY = 400_000

    def __init__(self, tokens: list[bytes]):
        self.tokenizer = build_tokenizer(tokens)
        self.tokens = np.array(tokens, dtype=object)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.characters = np.array([ord(c) for c in byte_characters()], np.uint32)
        self.forget()

    def forget(self) -> None:
        self.known = pa.array(self.tokens, pa.large_binary())
        self.ids = np.arange(len(self.tokens), dtype=np.int32)
        self.edges = np.arange(len(self.tokens) + 1)

    def learn(self, pieces: pa.Array) -> None:
        """Encodes new pieces, one line each, and keeps their ids."""
        lines = np.insert(self.characters[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)],
                          np.cumsum(pc.binary_length(pieces).to_numpy()), ord("\n"))
        found = np.array(self.tokenizer.encode_batch_fast(
            [lines.tobytes().decode("utf-32-le")], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(found == len(self.tokens))
        self.edges = np.concatenate([self.edges, self.edges[-1] + ends - np.arange(len(ends))])
        self.ids = np.concatenate([self.ids, found[found != len(self.tokens)]])
        self.known = pa.concat_arrays([self.known, pieces])

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct pieces is kept."""
        if len(self.known) + len(pieces) > max(self.MEMORY, len(self.tokens) + len(pieces)):
            self.forget()
        found = pc.index_in(pieces, self.known)
        if found.null_count:
            new = found.is_null()
            fresh = np.cumsum(new.to_numpy(zero_copy_only=False)) - 1 + len(self.known)
            self.learn(pieces.filter(new))
            found = pc.if_else(new, pa.array(fresh, pa.int32()), found)
        return found.to_numpy()

    def encode(self, texts: list[str], offsets: bool) -> tuple[pa.Array, pa.Array | None]:
        """The ids of each text and, if asked for, the character at which each token ends."""
        whole = "".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        if not whole:
            none = pa.array([[]] * len(texts), pa.list_(pa.int32()))
            return none, none if offsets else None
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        byte_at = np.concatenate([[0], np.cumsum(width)])
        # The last text may be empty and so begin where all characters end.
        starts = np.flatnonzero(split_starts(points, bounds[:-1][bounds[:-1] < len(points)]))
        edges = np.append(byte_at[starts], byte_at[-1]).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(edges), pa.py_buffer(whole.encode())]).dictionary_encode()
        which = self.places(pieces.dictionary)[pieces.indices.to_numpy()]
        count = self.edges[which + 1] - self.edges[which]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.edges[which] - ends + count, count)]
        tokens_before = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        lists = lambda values: pa.ListArray.from_arrays(
            pa.array(tokens_before.astype(np.int32)), pa.array(values.astype(np.int32)))
        if not offsets:
            return lists(ids), None
        character = np.searchsorted(byte_at, np.cumsum(self.sizes[ids]))
        return lists(ids), lists(character - np.repeat(bounds[:-1], np.diff(tokens_before)))


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    """Once for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    with open(SparkFiles.get(name), "rb") as lines:
        return Encoder(read_ranks(lines.readlines()))


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of about ``most`` in total size; one row is never cut."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1))
    yield from zip(edges.tolist(), [*edges[1:].tolist(), len(sizes)])


def share_ranks(df: DataFrame, path: str | None = None) -> str:
    """Sends the rank file to every executor and returns its name there.

    ``path`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(texts: DataFrame, ranks: str | None = None, offsets: bool = True,
           keep_text: bool = False, verify: bool = False) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` and, unless switched off, ``ends``.

    With ``keep_text`` the text comes next. With ``verify`` the ids are decoded at once, and
    ``decodes`` tells whether they give the text again.

    ``ends`` holds the character of the text at which each token ends; a token that
    ends inside a character counts that character. Null and empty texts have no
    tokens. Special tokens are not recognised: their strings are ordinary text.
    """
    name = share_ranks(texts, ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            column = batch.column(1).fill_null("")
            lengths = pc.binary_length(column).to_numpy()
            for a, b in slices(lengths, 1 << 20):
                ids, ends = encoder.encode(column.slice(a, b - a).to_pylist(), offsets)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0).slice(a, b - a), "ids": ids}
                    | ({"ends": ends} if offsets else {})
                    | ({"text": batch.column(1).slice(a, b - a)} if keep_text else {})
                    | ({"decodes": [back == text.encode() for back, text in zip(
                        decoded_bytes(encoder, ids), column.slice(a, b - a).to_pylist())]} if verify else {}))

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, ids array<int>" + ", ends array<int>" * offsets
        + ", text string" * keep_text + ", decodes boolean" * verify)


def decoded_bytes(encoder: Encoder, column: pa.Array) -> list[bytes | None]:
    """The bytes that each list of ids stands for."""
    found = []
    for at in range(0, len(column), 256):  # few tokens in memory at once
        part = column.slice(at, 256)
        ids, counts = part.flatten().to_numpy(), pc.list_value_length(part).fill_null(0).to_numpy()
        whole = b"".join(encoder.tokens[ids])
        ends = np.concatenate([[0], np.cumsum(encoder.sizes[ids])])[np.cumsum(counts)].tolist()
        found += [whole[a:b] if valid else None for a, b, valid in zip(
            [0, *ends], ends, part.is_valid().to_pylist())]
    return found


def decode(ids: Column, ranks_name: str) -> Column:
    """The bytes that a column of token ids stands for; null ids have null bytes.

    ``ranks_name`` is what :func:`share_ranks` returned. The bytes need not be valid
    UTF-8 when ids were cut inside a character.
    """
    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array(decoded_bytes(_encoder(ranks_name), column), pa.binary())

    return decoded(ids)


def round_trip(texts: DataFrame, ranks: str | None = None) -> DataFrame:
    """Digests of every text's ids and of the bytes decoded from them."""
    found = encode(texts, ranks, offsets=False)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), share_ranks(texts, ranks)), 256).alias("decoded_sha256"))
