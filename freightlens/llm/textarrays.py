"""Whole columns of text as flat arrays, without a Python object per word.

An Arrow string column is one byte buffer plus offsets. The functions here
find words in that buffer and hash them with vectorised arithmetic, so a task
reads gigabytes of text at array speed. Work is cut into chunks of whole
documents of about ``CHUNK_BYTES``; memory follows the chunk (or the longest
single document), never the partition.

Words are hashed as polynomials over their bytes modulo 2**64, taken from
running sums, then mixed; two words share a hash with probability near 2**-64
per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE**i`` and its modular inverse for i < n (kept and grown as needed)."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def byte_table(lower: bool = True, separators: bytes = b" \t\n\v\f\r") -> np.ndarray:
    """A 256-entry table: A-Z lower-cased, separators mapped to 0."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_WORDS = byte_table()
#: ASCII punctuation and control characters separate words as well.
PLAIN_WORDS = byte_table(separators=bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at.astype(np.int64)


def chunks(column: pa.Array, size: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) for runs of whole documents of about ``size`` bytes."""
    if not len(column):
        return
    data, at = buffers(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + (size or CHUNK_BYTES), side="right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


class Words:
    """The words of a run of documents: byte spans, document numbers and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACE_WORDS):
        text = table[data]
        inside = np.zeros(len(text) + 2, np.bool_)
        inside[1:-1] = text != 0
        edges = inside[1:] != inside[:-1]
        # A word also ends where its document ends.
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(text))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        bounds = np.flatnonzero(edges)
        if len(joined):
            bounds = np.sort(np.concatenate([bounds, np.unique(joined).repeat(2)]))
        self.start, self.end = bounds[::2], bounds[1::2]
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        #: Index of each document's first word, and one past the last document's.
        self.first = np.searchsorted(self.start, offsets)
        power, inverse = powers(len(text) + 1)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * power[:-1], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * inverse[self.start] + np.uint64(1))

    def __len__(self) -> int:
        return len(self.start)


def combined(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for every position i over ``words[i + o]`` for o in ``offsets`` (order matters)."""
    n = max(0, len(words) - max(offsets))
    total = np.zeros(n, np.uint64)
    for o in offsets:
        total = total * np.uint64(_BASE) + words[o:o + n]
    return mix(total)
