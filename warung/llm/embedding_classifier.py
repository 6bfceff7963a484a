"""Text classification with learned subword embeddings.

Every word and every run of three and four bytes of a text is hashed to a row of an
embedding table.  A text is the mean of its rows, and a softmax layer turns the mean
into class probabilities.  Table and layer are learnt together by stochastic gradient
descent in NumPy, on a bounded sample of labelled texts.  Words inside a repeated run
of three words add one more, shared feature.

Scoring needs only one number per table row, its vote for class 1: the mean of the
votes over a whole text is the log-odds.  Null and empty texts have no features and
get the share of class 1 in the sample.  Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.labelled import labelled_sample
from warung.llm.words import Words, covered, repeated, slices
from warung.sources.tables import read_table

BITS = 17
_MULTIPLIER = np.uint32(0x9E3779B1)


def _features(w: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers with the boundaries of each text, one kind of feature at a time."""
    yield (w.key >> np.uint64(64 - BITS)).astype(np.int64), w.first
    for n in (3, 4):
        size = len(w.raw) - n + 1
        if size <= 0:
            continue
        code = np.full(size, n, np.uint32)
        for i in range(n):
            code *= np.uint32(257)
            code += w.raw[i:i + size]
        code *= _MULTIPLIER
        # A run that reaches into the next text counts for the text where it begins
        # only if it fits there, so the last n - 1 bytes of each text begin none.
        keep = np.ones(size, bool)
        for i in range(1, n):
            last = w.offsets[1:] - i
            keep[last[(last >= w.offsets[:-1]) & (last < size)]] = False
        yield (code >> np.uint32(32 - BITS))[keep].astype(np.int64), np.searchsorted(np.flatnonzero(keep), w.offsets)
    start, key = w.windows(3)
    again = np.flatnonzero(covered(start[repeated(key, w.row[start])], 3, len(w.key)))
    yield np.full(len(again), 1 << BITS), np.searchsorted(again, w.first)


class Model(NamedTuple):
    votes: np.ndarray  # per bucket: what it adds to the log-odds of class 1
    bias: float


def _mean_votes(column: pa.Array, model: Model) -> np.ndarray:
    w = Words(column)
    total, count = np.zeros(w.rows), np.zeros(w.rows)
    for bucket, edges in _features(w):
        sums = np.zeros(len(bucket) + 1)
        np.cumsum(model.votes[bucket], out=sums[1:])
        total += sums[edges[1:]] - sums[edges[:-1]]
        count += np.diff(edges)
    return total / np.maximum(count, 1) + model.bias


def fit(sample: pa.Table, dim: int = 8, epochs: int = 6, batch: int = 32, rate: float = 0.5, seed: int = 3) -> Model:
    """Learn the embedding table and the softmax layer from texts with 0/1 labels."""
    label = np.asarray(sample["label"], int)
    if len(np.unique(label)) < 2:
        return Model(np.zeros((1 << BITS) + 1, np.float32), 0.0)
    text, rows = sample["text"].combine_chunks(), []
    for a, b in slices(text):
        w = Words(text[a:b])
        parts = list(_features(w))
        for i in range(w.rows):
            own = np.concatenate([bucket[edges[i]:edges[i + 1]] for bucket, edges in parts])
            bucket, n = np.unique(own, return_counts=True)
            rows.append((bucket.astype(np.int32), (n / max(len(own), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, ((1 << BITS) + 1, dim)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    odds = float(np.log(label.mean() / (1 - label.mean())))
    bias, scale = np.array([-odds / 2, odds / 2], np.float32), np.float32(20)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            sizes = [len(rows[i][0]) for i in own]
            bucket = np.concatenate([rows[i][0] for i in own])
            share = np.concatenate([rows[i][1] for i in own])[:, None] * scale
            member = np.repeat(np.arange(len(own)), sizes)
            mean = np.stack([np.bincount(member, (table[bucket, d] * share[:, 0]), len(own)) for d in range(dim)], 1)
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(own)), label[own]] -= 1
            back = (p @ layer.T).astype(np.float32)
            layer -= step * (mean.T @ p / len(own)).astype(np.float32)
            np.subtract.at(table, bucket, step * share * back[member] / len(own) * 8)
    return Model((table @ (layer[:, 1] - layer[:, 0]) * scale).astype(np.float32), odds)


def classify(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Probability of class 1 for each text; the model has a fixed size and travels by broadcast."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [_mean_votes(column[a:b], sent.value) for a, b in slices(column)]
        odds = np.concatenate(parts) if parts else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return score(F.col(text))


def bucket_of(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def run_quality_scores(spark: SparkSession, base: str, max_docs: int = 4000, max_chars: int = 50_000) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = bucket_of("doc_id", 3) == 1
    model = fit(labelled_sample(docs, read_table(spark, base, "labels"), "quality", ~held_out, max_docs, max_chars))
    return (docs.select("doc_id", held_out.alias("held_out"), classify(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
