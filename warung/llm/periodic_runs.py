"""Periodic runs: stretches of a text that say the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least ``min_words`` and ``min_periods * q`` words long and that no
neighbouring word extends.  Runs are found by uniting suffixes in the order of their
common prefixes:

1. Suffixes are sorted; each pair of neighbours has the length of its common prefix.
2. From the longest common prefix down, the classes of both neighbours are united.
   A class keeps its word positions in order.
3. When two positions first become neighbours within a class, at a distance no larger
   than the common prefix, they seed the run that begins at the first of them.

All runs are found this way, each once.  A run of period q holds, at its start and one
period later, suffixes with a common prefix of its length less q; any position between
them in that class would give the run a smaller period.

Only words covered by a repeated stretch of the shortest useful common prefix are
sorted, so ordinary prose costs little.  Memory grows with the longest single text.

Null and empty texts have no words and no runs, and the collapsed text is empty.
Repeated rows are judged alike, an empty table gives an empty result, and other
columns pass through unchanged.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.words import Words, covered, repeated, slices

MIN_WORDS = 24
MIN_PERIODS = 3

_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("text", T.StringType())])


class Positions:
    """An ordered set of positions in blocks, so that adding one moves few others."""

    BLOCK = 1000

    def __init__(self, first: int):
        self.blocks, self.size = [[first]], 1

    def _block(self, at: int) -> int:
        if len(self.blocks) == 1:
            return 0
        return max(bisect_left(self.blocks, at, key=lambda b: b[0] + 1) - 1, 0)

    def add(self, at: int) -> None:
        k = self._block(at)
        block = self.blocks[k]
        insort(block, at)
        self.size += 1
        if len(block) > 2 * self.BLOCK:
            self.blocks[k:k + 1] = [block[:self.BLOCK], block[self.BLOCK:]]

    def around(self, at: int) -> tuple[int | None, int | None]:
        """The neighbours of a member."""
        k = self._block(at)
        block = self.blocks[k]
        i = bisect_left(block, at)
        before = block[i - 1] if i else self.blocks[k - 1][-1] if k else None
        after = block[i + 1] if i + 1 < len(block) else self.blocks[k + 1][0] if k + 1 < len(self.blocks) else None
        return before, after


def sorted_suffixes(key: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the common prefix of each with the one before.

    ``end[i]`` is where the stretch of word ``i`` ends; suffixes of different stretches
    have nothing in common.
    """
    n = len(key)
    _, rank = np.unique(key, return_inverse=True)
    _, rank = np.unique(end * (n + 1) + rank, return_inverse=True)
    levels, step, place = [rank], 1, np.arange(n)
    while rank.max(initial=-1) < n - 1:
        after = np.where(place + step < end, rank[np.minimum(place + step, n - 1)] + 1, 0)
        _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        levels.append(rank)
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = place
    left, right, common = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(range(len(levels))):
        a, b = left + common, right + common
        inside = (a < end[left]) & (b < end[right])
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += same << level
    return order, np.append(0, common)[:n]


def find_runs(key: np.ndarray, end: np.ndarray, min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs among words with equal keys, in stretches given by ``end``."""
    least = shortest_prefix(min_words, min_periods)
    order, common = sorted_suffixes(key, end)
    parent: dict[int, int] = {}
    members: dict[int, Positions] = {}
    runs = []

    def root(at: int) -> int:
        if at not in parent:
            parent[at] = at
            members[at] = Positions(at)
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    pairs = np.flatnonzero(common >= least)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]
    begins = np.append(True, end[1:] != end[:-1])
    for a, b, prefix in zip(order[pairs - 1].tolist(), order[pairs].tolist(), common[pairs].tolist()):
        large, small = root(a), root(b)
        if members[large].size < members[small].size:
            large, small = small, large
        into, moved = members[large], [at for block in members.pop(small).blocks for at in block]
        for at in moved:
            into.add(at)
        own = set(moved)
        for at in moved:
            before, after = into.around(at)
            for first, second in ((before, at), (at, after)):
                if first is None or second is None or (first in own and second in own):
                    continue
                period = second - first
                if (prefix + period >= max(min_words, min_periods * period)
                        and (begins[first] or key[first - 1] != key[second - 1])):
                    runs.append((first, prefix + period, period))
        parent[small] = large
    return runs


def shortest_prefix(min_words: int, min_periods: int) -> int:
    """The shortest common prefix that two suffixes one period apart can have in a run."""
    return min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))


def runs_of_texts(words: Words, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the runs in some texts, in order of start and period."""
    least, n = shortest_prefix(min_words, min_periods), len(words.key)
    start, window = words.windows(least)
    again = start[repeated(window, words.row[start])]
    if not len(again):
        return (np.zeros(0, np.int64),) * 3
    inside = covered(again, least, n)
    at = np.flatnonzero(inside)
    new = np.append(True, (np.diff(at) > 1) | (np.diff(words.row[at]) > 0))
    edges = np.append(np.flatnonzero(new), len(at))
    found = find_runs(words.key[at], edges[np.cumsum(new)], min_words, min_periods)
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs[:, 0] = at[runs[:, 0]]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def without_words(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts as their remaining words, joined by single spaces."""
    left = np.flatnonzero(~gone)
    depth = np.zeros(len(words.raw) + 1, np.int32)
    depth[words.start[left]] += 1
    depth[words.end[left]] -= 1
    mask = np.cumsum(depth[:-1]) > 0
    joint = words.end[left[:-1]][words.row[left[1:]] == words.row[left[:-1]]]
    raw = words.raw.copy()
    raw[joint] = 0x20
    mask[joint] = True
    offsets = np.append(0, np.cumsum(mask))[words.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), words.rows, [None, pa.py_buffer(offsets), pa.py_buffer(raw[mask])]).cast(pa.string())


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """``n_words``, ``runs`` in order, and ``text`` with one period left of each run.

    A word goes if any run holds it after that run's first period.
    """
    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        parts = []
        for a, b in slices(column):
            words = Words(column[a:b])
            start, length, period = runs_of_texts(words, min_words, min_periods)
            change = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            left = without_words(words, np.cumsum(change[:-1]) > 0)
            row = words.row[start]
            runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - words.first[row], length, period)], _RUN.names)
            offsets = np.searchsorted(row, np.arange(words.rows + 1)).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), left], _FOUND.names))
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in _RUN.names]))),
                          ("text", pa.string())])
        return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)
    return find(text)


def run_digest(found: Column) -> list[Column]:
    """One row's runs in numbers and hashes: how many, the one repeated most often, and what is left."""
    runs = found["runs"]
    # Exact order of length / period: compare products, not rounded ratios.
    best = F.reduce(runs, F.element_at(runs, 1), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    best = F.when(F.size(runs) > 0, best)
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    return [F.size(runs).cast("long").alias("n_runs"), *(best[n].alias(n) for n in _RUN.names),
            F.floor(F.lit(1000) * best["length"] / best["period"]).alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"), F.sha2(found["text"], 256).alias("collapsed_sha256")]
