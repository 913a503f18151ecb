"""Vectorised byte and word helpers that the corpus operators run inside Spark tasks.

Texts arrive as Arrow string columns. ``text_chunks`` joins a few hundred texts into one byte buffer,
so that numpy works on long arrays while memory stays at a small multiple of ``CHUNK_BYTES`` (or of the
longest single text). All hashes are fixed: every task on every machine gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096  # a document's index within a chunk fits in twelve bits

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 4, so that swapped bytes change nearly all bits
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Chunk:
    """Neighbouring rows of a batch; each text stands in ``data`` between newline bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # of each text in data
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of about ``size`` bytes; a null text counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, before + size, "right"))
        last = min(max(last, first + 1), first + CHUNK_ROWS)
        data = np.frombuffer(b"\n" + b"\n".join(texts[first:last].to_pylist()) + b"\n", np.uint8)
        own = lengths[first:last]
        yield Chunk(first, data, 1 + np.concatenate([[0], np.cumsum(own + 1)[:-1]]), own)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 2 * CHUNK_ROWS)
            with np.errstate(over="ignore"):
                grown = [np.cumprod(np.where(np.arange(n) == 0, np.uint64(1), np.uint64(base)), dtype=np.uint64)
                         for base in (_BASE, _BASE_INVERSE)]
            if n > 4 * CHUNK_BYTES:  # a very long text: don't keep its tables
                return grown[0], grown[1]
            self.up, self.down = grown
        return self.up, self.down


_powers = _Powers()


class SpanHasher:
    """Hashes of any spans of a byte buffer, from one pass over it; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(len(data) + 1)
        with np.errstate(over="ignore"):
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:len(data)], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def rolling(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes from each position on; less thorough, but fast."""
        with np.errstate(over="ignore"):
            found = (self._sums[size:] - self._sums[:-size]) * self._down[:len(self._sums) - size]
            return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Words of a chunk in text order: byte span, hash, and the index of the text that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    counts: np.ndarray  # per text


def split_words(chunk: Chunk, in_word: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of ``in_word`` bytes, A-Z lower-cased before hashing if asked."""
    inside = in_word[chunk.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = SpanHasher(LOWER[chunk.data] if lower else chunk.data)(starts, ends)
    bounds = np.append(np.searchsorted(starts, chunk.starts), len(starts))
    counts = np.diff(bounds)
    return Words(starts, ends, hashes, np.repeat(np.arange(len(chunk)), counts), counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring values, in order; text borders are up to the caller."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)


def sum_per_text(chunk: Chunk, values: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text; separator bytes must hold 0."""
    return np.add.reduceat(values, chunk.starts)


def byte_ngrams(chunk: Chunk, size: int, bits: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the ``size`` bytes (up to 4) from each byte on, and which of these lie within one text."""
    data = LOWER[chunk.data] if lower else chunk.data
    grams = np.zeros(len(data), np.uint32)
    for i in range(size):
        grams[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    inside = np.ones(len(data), bool)
    ends = chunk.starts + chunk.lengths
    inside[0] = False
    for i in range(size):
        inside[ends - i] = False  # a short text clears its separator again, which is no gram either
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits), inside
