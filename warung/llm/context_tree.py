"""Language-model scores by context-tree weighting.

A text is a series of words, each spelt in bytes and closed by a space, and then one
end.  Every byte is eight binary choices.  For each choice the model keeps, for all
contexts of zero to ``depth`` preceding bytes, how often it was 0 and 1 in the training
texts.  Each context offers its Krichevsky-Trofimov estimate; context-tree weighting
mixes the estimates of all depths by how well each has described the training data.

Contexts run on across spaces, into the words before; before a text stand spaces.

Texts are handled in slices of ``SLICE`` bytes.  Each slice is reduced to its distinct words
and bytes in context, with counts, before anything is shuffled.  The added-up counts
grow into the tree, and each slice gets back the scores of what it holds, which its texts
then look up.  All these tables grow with the corpus and stay distributed.

Beside the model's score stands the plain one of single words with one added to each
count.  Null and empty texts consist of the end alone.  Repeated rows get equal scores.
A very long text is the last of its slice.  Other columns pass through unchanged, whatever
their names.  An empty table gives an empty result; an empty training part leaves every
estimate at one half.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.embedding_classifier import bucket_of
from warung.llm.store import settled
from warung.llm.words import Words, slices, text_bytes
from warung.sources.tables import read_table

DEPTH = 4
SLICE = 32_000_000
#: Writes numbers as differences from the one before; the keys of a slice are in order.
DELTAS = {"parquet.writer.version": "PARQUET_2_0"}
SPACE_BYTE = 0x20  # closes each word and never occurs within one
WORD = np.uint64(1 << 63)  # marks the keys of words, which are negative as signed numbers

_SCORES = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])


class _Spelling(NamedTuple):
    """What some texts consist of, each part with the row of its text."""
    gram: np.ndarray  # a byte in the lowest eight bits, the bytes before it in the next ones, nearest first
    gram_row: np.ndarray
    word: np.ndarray  # keys of the words, and of the ends of texts
    word_row: np.ndarray


def _spell(column: pa.Array, depth: int) -> _Spelling:
    w = Words(column, lower=True)
    size = w.end - w.start
    # Each text has ``depth`` spaces before it, which are context only, and one more behind it, its end.
    spelt = np.bincount(w.row, size + 1, w.rows).astype(np.int64) + 1
    raw = np.full(spelt.sum() + w.rows * depth, SPACE_BYTE, np.uint8)
    begin = np.cumsum(size + 1) - size - 1 + w.row * (depth + 1) + depth
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    raw[np.repeat(begin, size) + within] = w.raw[np.repeat(w.start, size) + within]
    gram = raw.astype(np.int64)
    for i in range(1, depth + 1):
        gram[i:] |= raw[:-i].astype(np.int64) << (8 * i)
    row = np.repeat(np.arange(w.rows), spelt)
    return _Spelling(gram[np.arange(len(row)) + depth * (row + 1)], row,
                     (np.concatenate([w.key, np.zeros(w.rows, np.uint64)]) | WORD).view(np.int64),
                     np.concatenate([w.row, np.arange(w.rows)]))


def _number_slices(text: str):
    """Add ``slice``: texts that begin within the same ``SLICE`` bytes of a task's input share one."""
    def run(batches):
        task, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            _, offsets = text_bytes(batch["own"].field(text))
            number = task + (before + offsets[:-1]) // SLICE
            before += int(offsets[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "slice"])
    return run


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several parts, with the sums of their counts."""
    key, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return key, np.bincount(at, np.concatenate([n for _, n in parts]), len(key)).astype(np.int64)


def _count(depth: int):
    """Distinct words and bytes in context of each slice, with how often they occur in training texts."""
    def told(number, parts):
        key, n = _added(parts)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), number)), pa.array(key), pa.array(n)], names=["slice", "key", "n"])

    def run(batches):
        current, parts = None, []
        for batch in batches:
            number = np.asarray(batch["slice"])
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if parts and number[start] != current:
                    yield told(current, parts)
                    parts = []
                current = number[start]
                for a, b in slices(batch["text"][start:stop]):
                    s = _spell(batch["text"][start + a:start + b], depth)
                    train = np.asarray(batch["train"][start + a:start + b]).astype(np.int64)
                    parts.append(_added([(s.gram, train[s.gram_row]), (s.word, train[s.word_row])]))
        if parts:
            yield told(current, parts)
    return run


def _score(text: str, depth: int, total: int, kinds: int):
    """Scores of the texts of one slice from the values of its words and bytes in context."""
    def run(rows: pa.Table, values: pa.Table) -> pa.Table:
        key = np.asarray(values["key"])
        order = np.argsort(key)
        key, value = key[order], np.asarray(values["value"])[order]
        of = lambda keys: value[np.searchsorted(key, keys)]
        column = pa.concat_arrays([chunk.field(text) for chunk in rows["own"].chunks])
        parts = []
        for a, b in slices(column):
            s = _spell(column[a:b], depth)
            seen = of(s.word)
            n = np.bincount(s.word_row, minlength=b - a)
            base = np.bincount(s.word_row, np.log10(seen + 1), b - a) - n * math.log10(total + kinds + 1)
            parts.append([n, np.bincount(s.word_row[seen > 0], minlength=b - a), np.full(b - a, total), base,
                          np.bincount(s.gram_row, of(s.gram), b - a)])
        scores = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], _SCORES.names)
        return pa.table({"own": rows["own"], "scores": scores})
    return run


def _log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x`` of at least one half."""
    y, shift = x + 8, F.lit(1.0)
    for i in range(8):
        shift = shift * (x + i)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(shift)


def _kt() -> Column:
    """Log-probability of ``zeros`` and ``ones`` under the Krichevsky-Trofimov estimator."""
    return (_log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5)
            - _log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi))


def gram_scores(grams: DataFrame, depth: int) -> DataFrame:
    """``gram`` and ``score``, the log10 probability of its byte after its context.

    ``grams`` holds counts ``n``; those with a count of 0 get scores without having
    been learnt from.
    """
    bits = grams.select("gram", "n", (F.col("gram").bitwiseAND(255)).alias("byte"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i"))
    # A node is the bits known so far with a 1 in front.
    bits = bits.select("gram", "n", (F.col("gram") - F.col("byte")).alias("context"),
                       F.expr("shiftleft(1L, i) | shiftright(byte, 8 - i)").alias("node"),
                       F.expr("shiftright(byte, 7 - i) & 1").alias("bit"))
    own = bits.groupBy("context", "node").agg(F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones"))
    levels = {depth: settled(own.withColumn("kt", _kt()).withColumn("weighted", F.col("kt")), "context-tree")}
    for d in range(depth - 1, -1, -1):
        mask = (1 << (8 * (d + 1))) - 1  # the lowest byte of a context is empty
        up = levels[d + 1].groupBy(F.col("context").bitwiseAND(mask).alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below"))
        up = up.withColumn("kt", _kt()).withColumn("top", F.greatest("kt", "below"))
        half = F.log((F.exp(F.col("kt") - F.col("top")) + F.exp(F.col("below") - F.col("top"))) / 2)
        levels[d] = settled(up.withColumn("weighted", F.col("top") + half).drop("top", "below"), "context-tree")

    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    mixed = None
    for d in range(depth + 1):
        weight = F.exp(F.col("kt") - F.col("weighted") - math.log(2)) if d < depth else F.lit(1.0)
        here = levels[d].select("context", "node", F.least(weight, F.lit(1.0)).alias("w"), estimate.alias("p"))
        if mixed is None:
            mixed = here.select("context", "node", (F.col("w") * F.col("p")).alias("one"), (1 - F.col("w")).alias("rest"))
            continue
        above = mixed.select(F.col("context").alias("shorter"), "node", "one", "rest")
        mask = (1 << (8 * d)) - 1
        mixed = (here.withColumn("shorter", F.col("context").bitwiseAND(mask)).join(above, ["shorter", "node"])
                 .select("context", "node", (F.col("one") + F.col("rest") * F.col("w") * F.col("p")).alias("one"),
                         (F.col("rest") * (1 - F.col("w"))).alias("rest")))
    chance = F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one"))
    return bits.join(mixed, ["context", "node"]).groupBy("gram").agg(F.sum(F.log10(chance)).alias("score"))


def score_texts(docs: DataFrame, train: Column, text: str = "text", depth: int = DEPTH, result: str = "language_model") -> DataFrame:
    """Add a struct ``result`` with the scores of each text under a model of the rows where ``train`` holds.

    Fields: ``n_tokens``, ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("own"), F.coalesce(train, F.lit(False)).alias("train"))
    rows = settled(rows.mapInArrow(_number_slices(text), T.StructType([*rows.schema, T.StructField("slice", T.LongType())])), "context-tree")
    held = settled(rows.select(F.col("own")[text].alias("text"), "train", "slice")
                   .mapInArrow(_count(depth), "slice long, key long, n long"), "context-tree", **DELTAS)

    counts = settled(held.groupBy("key").agg(F.sum("n").alias("n")), "context-tree")
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    grams = gram_scores(counts.where("key >= 0").withColumnRenamed("key", "gram"), depth)
    values = settled(grams.select(F.col("gram").alias("key"), F.col("score").alias("value"))
                     .unionByName(words.select("key", F.col("n").cast("double").alias("value"))), "context-tree")

    known = held.select("slice", "key").join(values, "key")
    scored = rows.select("slice", "own").groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(
        _score(text, depth, total, kinds), T.StructType([rows.schema["own"], T.StructField("scores", _SCORES)]))
    return scored.select(*(F.col("own")[c].alias(c) for c in docs.columns if c != result), F.col("scores").alias(result))


def run_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh of the ids is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = bucket_of("doc_id", 7) == 2
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(texts, ~F.col("held_out")).select("doc_id", "held_out", "language_model.*")
