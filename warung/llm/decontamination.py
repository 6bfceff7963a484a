"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items are cut into passages of at most ``PASSAGE`` words and weighted by
TF-IDF, with document frequencies from the whole corpus.  Every ``SPACE_PASSAGES``
passages get a latent space of their own, from their singular value decomposition, in
which words that they use together lie close.  A space thus has as many dimensions for
each passage however large the benchmark is.  Every stretch of every document is folded
into each space and compared with its passages by cosine.  This finds paraphrases that
change or move some words.

A stretch is longer than a short passage, so its other words can hide the passage from
the cosine.  Therefore each passage is also looked up by its rarest run of ``RUN`` words,
which finds every passage that stands in a document unchanged.

Candidates are then checked word by word: the longest common subsequence must hold most
of the passage, and so must the passage's answer words, its rarest ones.

The benchmark is the query set.  It passes the corpus in blocks of ``block_items`` items,
so what travels to the tasks, and what the driver decomposes at once, is bounded.  Null and empty texts match nothing; items
without an id or words are left out; repeated rows match alike; an empty corpus or
benchmark gives an empty result.
"""

from __future__ import annotations

import math
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.llm.store import settled
from warung.llm.words import SPACE, Words, slices
from warung.sources.tables import read_table

PASSAGE = 40
STEP = 20  # a stretch is three steps long, so it holds every passage that begins in its first step
TERM_BITS = 17
SPACE_PASSAGES = 250
DIMENSIONS = 64
RUN = 5
ANSWER_WORDS = 5
_SEPARATORS = SPACE.copy()
_SEPARATORS[[i for i in range(128) if not chr(i).isalnum()]] = True


def _split(column: pa.Array) -> tuple[Words, np.ndarray]:
    w = Words(column, lower=True, separators=_SEPARATORS)
    return w, (w.key >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _passages(w: Words) -> list[tuple[int, int, int]]:
    """Row, first and last word of nearly equal parts of each text."""
    out = []
    for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
        edges = np.linspace(a, b, math.ceil((b - a) / PASSAGE) + 1).astype(int)
        out += [(i, x, y) for x, y in zip(edges[:-1], edges[1:])]
    return out


def _text_terms(batches):
    """For each hashed term, how many texts of a slice hold it; term -1 counts the texts."""
    for batch in batches:
        for a, b in slices(batch["text"]):
            w, term = _split(batch["text"][a:b])
            held = np.unique(w.row * (1 << TERM_BITS) + term) % (1 << TERM_BITS)
            own, n = np.unique(held, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(own, -1)), pa.array(np.append(n, b - a))], names=["term", "n"])


def term_weights(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """Inverse document frequency over ``docs`` of the hashed terms of ``items``; 0 for other terms."""
    count = lambda df: df.select("text").mapInArrow(_text_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    wanted = count(items).select("term")
    rows = count(docs).join(wanted, "term", "right").toArrow()
    term, n = np.asarray(rows["term"]), np.nan_to_num(np.asarray(rows["n"], float))
    weight = np.zeros(1 << TERM_BITS, np.float32)
    total = n[term == -1].sum()
    own = term >= 0
    weight[term[own]] = np.log((total + 1) / (n[own] + 1)) + 0.1
    return weight


class Space(NamedTuple):
    """Latent space of some passages, the first of which is number ``begin`` of its block."""
    begin: int
    place: np.ndarray  # row in ``basis`` of each hashed term; 0 for terms that no passage holds
    basis: np.ndarray  # weighted place in the space of each term
    vectors: np.ndarray  # direction of each passage
    lengths: np.ndarray


def latent_space(terms: list[np.ndarray], weight: np.ndarray, begin: int = 0, dimensions: int = DIMENSIONS) -> Space:
    """Space of the leading singular vectors of the passages with these hashed ``terms``."""
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    own, at = np.unique(np.concatenate(terms), return_inverse=True)
    matrix = np.zeros((len(terms), len(own)))
    np.add.at(matrix, (row, at), weight[own][at])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1), 1e-9)[:, None]
    values, left = np.linalg.eigh(matrix @ matrix.T)  # in rising order
    left, values = left[:, -dimensions:], values[-dimensions:]
    left, values = left[:, values > 1e-9], values[values > 1e-9]
    basis = np.zeros((len(own) + 1, len(values)), np.float32)
    basis[1:] = (matrix.T @ left) / np.sqrt(values) * weight[own][:, None]
    place = np.zeros(len(weight), np.int32)
    place[own] = np.arange(len(own)) + 1
    vectors = np.stack([basis[place[t]].sum(0) for t in terms])
    lengths = np.linalg.norm(vectors, axis=1)
    return Space(begin, place, basis, vectors / np.maximum(lengths, 1e-9)[:, None], lengths)


def rare_runs(w: Words, parts: list[tuple[int, int, int]], weight: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length in words: sorted keys of the rarest run of each passage, the passage, and the run's place in it.

    A passage with fewer than ``RUN`` words is one run.
    """
    out = {}
    sizes = np.asarray([min(y - x, RUN) for _, x, y in parts])
    for size in np.unique(sizes):
        start, key = w.windows(int(size))
        sums = np.concatenate([[0.0], np.cumsum(weight, dtype=float)])
        rarity = sums[start + size] - sums[start]
        which = np.flatnonzero(sizes == size)
        best = []
        for i in which:
            _, x, y = parts[i]
            a, b = np.searchsorted(start, [x, y - size + 1])
            best.append(a + int(np.argmax(rarity[a:b])))
        best = np.asarray(best)
        order = np.argsort(key[best], kind="stable")
        out[int(size)] = key[best][order], which[order], (start[best] - [parts[i][1] for i in which])[order]
    return out


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for y in b:
        hit = open_ & places.get(y, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(a) - open_.bit_count()


def _similar(w: Words, term: np.ndarray, spaces: list[Space], cosine: float):
    """Row, first word and passage of each stretch that lies close to a passage in its space."""
    # Steps of each text; a stretch is a step with the next two.
    steps = -(-w.counts() // STEP)
    row = np.repeat(np.arange(w.rows), steps)
    first_step = np.cumsum(steps) - steps
    begin = w.first[row] + (np.arange(len(row)) - first_step[row]) * STEP
    if not len(begin):
        return
    for space in spaces:
        place = space.place[term]
        sums = np.zeros((len(begin), space.basis.shape[1]), np.float32)
        for i in range(STEP):
            here = np.flatnonzero(begin + i < w.first[row + 1])
            sums[here] += space.basis[place[begin[here] + i]]
        stretch = sums.copy()
        for i in (1, 2):
            same = row[i:] == row[:-i]
            stretch[:-i][same] += sums[i:][same]
        # Divided by the larger length, so that a stretch with one rare word in common is no candidate.
        length = np.maximum(np.linalg.norm(stretch, axis=1)[:, None], space.lengths)
        for at, which in np.argwhere(stretch @ space.vectors.T >= cosine * length):
            yield row[at], begin[at], space.begin + which


def _same_run(w: Words, runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Row, first word and passage of each place that holds a passage's rarest run."""
    for size, (keys, which, offset) in runs.items():
        start, key = w.windows(size)
        low = np.searchsorted(keys, key)
        for at in np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == key):
            for i in range(low[at], np.searchsorted(keys, key[at], "right")):
                yield w.row[start[at]], start[at] - offset[i], which[i]


def _search(sent, cosine: float, common: float, answers: float):
    def run(batches):
        spaces, runs, owner, passages, rare = sent.value
        for batch in batches:
            for a, b in slices(batch["text"], 400_000):
                w, term = _split(batch["text"][a:b])
                found: dict[tuple[int, int], float] = {}
                for text_row, begin, which in chain(_same_run(w, runs), _similar(w, term, spaces, cosine)):
                    pair = (int(text_row), int(owner[which]))
                    if found.get(pair) == 1:
                        continue
                    own = passages[which]
                    x = max(begin - STEP // 2, w.first[text_row])
                    near = w.key[x:min(begin + 3 * STEP + STEP // 2, w.first[text_row + 1])].tolist()
                    answer = rare[which]
                    if len(answer.intersection(near)) < answers * len(answer):
                        continue
                    share = common_subsequence(own, near) / len(own)
                    if share >= common:
                        found[pair] = max(found.get(pair, 0.0), share)
                ids = batch["id"][a:b]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([r for r, _ in found], pa.int64())), pa.array([i for _, i in found], pa.int64()),
                    pa.array(found.values(), pa.float64())], names=["id", "item_id", "share"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", cosine: float = 0.5, common: float = 0.6, answers: float = 0.6,
                    block_items: int = 5_000, min_words: int = 5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each document that holds a passage of a benchmark item.

    ``share`` is the largest part of a passage's words that the document repeats in order.
    Items of fewer than ``min_words`` words are left out: any text may hold them by chance.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    long_enough = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) >= min_words
    items = benchmark.where(F.col(item_id).isNotNull() & long_enough).select(
        F.col(item_id).cast("long").alias("item_id"), F.lower(text).alias("text"))
    weight = term_weights(texts, items)
    blocks = math.ceil(items.count() / block_items)
    out = spark.createDataFrame([], f"id {texts.schema['id'].dataType.simpleString()}, item_id long, share double")
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        w, term = _split(own["text"])
        parts = _passages(w)
        if not parts:
            continue
        passages = [w.key[x:y].tolist() for _, x, y in parts]
        rare = [frozenset(w.key[x:y][np.argsort(-weight[term[x:y]], kind="stable")[:ANSWER_WORDS]].tolist()) for _, x, y in parts]
        terms = [term[x:y] for _, x, y in parts]
        edges = np.linspace(0, len(parts), math.ceil(len(parts) / SPACE_PASSAGES) + 1).astype(int)
        spaces = [latent_space(terms[x:y], weight, x) for x, y in zip(edges[:-1], edges[1:])]
        owner = np.asarray(own["item_id"])[[r for r, _, _ in parts]]
        sent = spark.sparkContext.broadcast((spaces, rare_runs(w, parts, weight[term]), owner, passages, rare))
        found = texts.mapInArrow(_search(sent, cosine, common, answers), out.schema)
        out = out.unionByName(found)
    return settled(out.groupBy(F.col("id").alias(doc_id), F.col("item_id").alias(item_id)).agg(F.max("share").alias("share")), "decontamination")


def run_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the share of it found."""
    return benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
