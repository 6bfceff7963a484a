"""Vectorised word splitting and hashing of Arrow text columns.

Tasks that need every word of every text work on the raw UTF-8 bytes of an Arrow
column with NumPy: no Python object is made per word.  Texts are handled in slices
of a few megabytes, so a task's memory does not depend on the batch size Spark
chose; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
SLICE_BYTES = 1_000_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

#: Byte classes: white space separates words in most operators.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``n + 1`` offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text gets its own."""
    _, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


class Words:
    """Words of some texts: byte ranges, owning row, and a 64-bit key per word.

    ``first[i]:first[i + 1]`` are the words of row ``i``.  Equal words have equal
    keys; different words share one with a chance of about 2**-64.
    """

    def __init__(self, column: pa.Array, lower: bool = False, separators: np.ndarray = SPACE):
        raw, self.offsets = text_bytes(column)
        self.raw = LOWER[raw] if lower else raw
        n = len(self.raw)
        inside = ~separators[self.raw]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.empty(n, bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | edge[:n]))
        after = np.empty(n, bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.rows = len(self.offsets) - 1
        self.row = np.repeat(np.arange(self.rows), np.diff(self.first))
        self.key = self.span_keys(self.start, self.end)

    def _prefix(self) -> np.ndarray:
        if not hasattr(self, "_sums"):
            sums = np.zeros(len(self.raw) + 1, np.uint64)
            np.cumsum(_BYTE_CODE[self.raw] * _power("base", _BASE, len(self.raw)), out=sums[1:])
            self._sums = sums
        return self._sums

    def span_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit key of the bytes in each range."""
        sums = self._prefix()
        shift = _power("inverse", _INVERSE, len(self.raw) + 1)
        return mix((sums[end] - sums[start]) * shift[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and key of every run of ``size`` consecutive words within one row."""
        n = len(self.key) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        start = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        key = np.zeros(n, np.uint64)
        for i in range(size):
            key *= _BASE
            key += self.key[i:i + n]
        return start, mix(key[start])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-word array over each row."""
        return np.bincount(self.row, flags, self.rows).astype(np.int64) if flags.dtype != bool else np.bincount(
            self.row[flags], minlength=self.rows)

    def bytes_per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    begins = np.zeros(n, bool)
    begins[starts] = True
    out = begins.copy()
    for i in range(1, size):
        out[i:] |= begins[:n - i]
    return out


def repeated(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which entries share both key and row with another entry."""
    own = mix(key + row.astype(np.uint64) * _BASE)
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(key), bool)
    again[1:] |= same
    again[:-1] |= same
    out = np.empty(len(key), bool)
    out[order] = again
    return out
