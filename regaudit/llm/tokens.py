"""Hashes of the tokens of many texts at once, straight from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
# Words end at a blank or at one of the characters 9 to 13.
WHITE_SPACE = (~((BYTES == 32) | (BYTES >= 9) & (BYTES <= 13))).astype(np.uint8)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def token_hashes(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = WHITE_SPACE
                 ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens, and where each text's tokens begin among them.

    ``data`` holds the bytes of all texts, ``bounds`` their limits. A token is a longest
    run of bytes of one kind; bytes of kind 0 separate tokens.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = kinds[data]
    edge = np.concatenate([[True], kind[1:] != kind[:-1], [True]])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    starts, sizes = edges[:-1], np.diff(edges)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    power = np.full(int(sizes.max()), BASE)
    power[0] = 1
    sums = np.add.reduceat(BYTE_VALUES[data] * np.cumprod(power)[place], starts)
    real = kind[starts] != 0
    return mix(sums + sizes.astype(np.uint64))[real], np.searchsorted(starts[real], bounds)


def text_slices(column: pa.Array, most: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) for runs of rows of about ``most`` bytes.

    Null texts count as empty. A single row is never cut.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    if not len(sizes):
        return
    edges = [*np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1)).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        data = np.frombuffer(b"".join(column.slice(a, b - a).to_pylist()), np.uint8)
        yield a, b, data, np.concatenate([[0], np.cumsum(sizes[a:b])])
