"""Toxicity by class-conditional Kneser-Ney models.

One model describes toxic texts, one ordinary texts.  Both predict words; as in
Kneser-Ney smoothing, a word counts by the number of different texts that it occurs
in, a fixed discount is taken from each count, and what is taken backs off: from the
word to its stem (its first bytes), and from the stem to counts that both classes
share.  A word that neither class has seen is thus judged by its stem, and one with a
rare stem hardly speaks for either class.

The log-likelihood ratio of a passage is divided by its number of words, and a text is
as toxic as its worst passage, however long the rest is.  The cut-off is learnt on
sample texts that the counts leave out.

Null and empty texts score as harmless.  Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.embedding_classifier import bucket_of
from warung.llm.labelled import labelled_sample
from warung.llm.words import SPACE, Words, slices
from warung.sources.tables import read_table

STEM_BYTES = 5
FLOOR = 1.0
_SEPARATORS = SPACE.copy()
_SEPARATORS[[i for i in range(128) if not chr(i).isalnum()]] = True


class Model(NamedTuple):
    """Log-likelihood ratios by word and, for unseen words, by stem; sorted keys.

    Entries of at most ``FLOOR`` are left out, but for words that a listed stem would
    otherwise misjudge.
    """
    words: np.ndarray
    word_ratio: np.ndarray
    stems: np.ndarray
    stem_ratio: np.ndarray
    cut: float


def _split(column: pa.Array) -> tuple[Words, np.ndarray]:
    w = Words(column, lower=True, separators=_SEPARATORS)
    return w, w.span_keys(w.start, np.minimum(w.end, w.start + STEM_BYTES))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def _worst(column: pa.Array, model: Model, passage: int) -> np.ndarray:
    """The highest log-likelihood ratio per word among the passages of each text."""
    w, stem = _split(column)
    known, ratio = _look_up(model.words, model.word_ratio, w.key)
    listed, by_stem = _look_up(model.stems, model.stem_ratio, stem)
    ratio = np.where(known, ratio, np.where(listed, by_stem, 0.0))
    sums = np.concatenate([[0.0], np.cumsum(ratio)])
    end = np.minimum(np.arange(len(ratio)) + passage, w.first[w.row + 1])
    mean = (sums[end] - sums[:-1]) / passage
    out = np.zeros(w.rows)
    np.maximum.at(out, w.row, mean)
    return out


def _ratios(counts: tuple[np.ndarray, np.ndarray], below: tuple[np.ndarray, np.ndarray], discount: float) -> list[np.ndarray]:
    """Smoothed probabilities per class, given the counts and the distribution to back off to."""
    out = []
    for n, lower in zip(counts, below):
        total = max(n.sum(), 1)
        taken = np.minimum(n, discount)
        out.append((n - taken) / total + taken.sum() / total * lower + 1e-12 * lower)
    return out


def fit(sample: pa.Table, discount: float = 2.0, passage: int = 1, hold_out: int = 5) -> Model:
    """Learn both models and the cut-off from texts with 0/1 labels.

    One of ``hold_out`` texts serves the cut-off alone.  The discount keeps words
    that occur in only one or two texts, often copies, from speaking at all.
    """
    none = np.zeros(0)
    label = np.asarray(sample["label"], int)
    if len(np.unique(label)) < 2:
        return Model(none.astype(np.uint64), none, none.astype(np.uint64), none, np.inf)
    text = sample["text"].combine_chunks()
    pairs = []
    for a, b in slices(text):
        w, stem = _split(text[a:b])
        pairs.append(np.unique(np.stack([w.row.astype(np.uint64) + np.uint64(a), w.key, stem]), axis=1))
    row, key, stem = np.concatenate(pairs, axis=1)
    row = row.astype(int)
    learn = row % hold_out != 0
    row, key, stem = row[learn], key[learn], stem[learn]
    toxic = label[row] == 1
    words, first, at = np.unique(key, return_index=True, return_inverse=True)
    by_word = tuple(np.bincount(at[toxic == c], minlength=len(words)) for c in (False, True))
    own_stem = stem[first]
    once = np.unique(np.stack([row.astype(np.uint64), stem]), axis=1)
    stems, at = np.unique(once[1], return_inverse=True)
    toxic = label[once[0].astype(int)] == 1
    by_stem = tuple(np.bincount(at[toxic == c], minlength=len(stems)) for c in (False, True))

    shared = (by_stem[0] + by_stem[1] + 0.5) / (by_stem[0] + by_stem[1] + 0.5).sum()
    stem_chance = _ratios(by_stem, (shared, shared), discount)
    stem_at = np.searchsorted(stems, own_stem)
    within = (by_word[0] + by_word[1]) / np.bincount(stem_at, by_word[0] + by_word[1], len(stems))[stem_at]
    word_chance = _ratios(by_word, tuple(p[stem_at] * within for p in stem_chance), discount)
    word_ratio = np.log(word_chance[1] / word_chance[0])
    stem_ratio = np.log(stem_chance[1] / stem_chance[0])
    use_stem = stem_ratio > FLOOR
    use_word = (word_ratio > FLOOR) | use_stem[stem_at]
    model = Model(words[use_word], word_ratio[use_word], stems[use_stem], stem_ratio[use_stem], 0.0)

    tuning = np.arange(len(label)) % hold_out == 0
    held = text.filter(pa.array(tuning))
    x = np.concatenate([_worst(held[a:b], model, passage) for a, b in slices(held)])
    y = label[tuning]
    order = np.argsort(-x, kind="stable")
    hits = np.cumsum(y[order])
    last = np.append(x[order][1:] != x[order][:-1], True)  # a cut lies between different values
    quality = np.where(last, 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1)), 0)
    best = int(np.argmax(quality))
    below = x[order][best + 1] if best + 1 < len(x) else 0.0
    return model._replace(cut=float((x[order][best] + below) / 2))


def toxicity(docs: DataFrame, model: Model, text: str = "text", passage: int = 1) -> Column:
    """Score from 0 to 1 of each text; at least 0.5 means toxic.

    The model covers a bounded sample, so it is bounded too and travels by broadcast.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [_worst(column[a:b], sent.value, passage) for a, b in slices(column)]
        ratio = np.concatenate(parts) if parts else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(2 * (ratio - sent.value.cut), -500, 500))))

    return score(F.col(text))


def run_toxicity_scores(spark: SparkSession, base: str, max_docs: int = 8000, max_chars: int = 50_000) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = bucket_of("doc_id", 5) == 0
    model = fit(labelled_sample(docs, read_table(spark, base, "labels"), "toxic", ~held_out, max_docs, max_chars))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
