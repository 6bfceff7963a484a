"""Mixing sources to target weights by balanced sampling with the cube method.

Each source should give a set number of words to the training mix.  A source whose
target is 1.3 times its size gives every document once, and each document a second
time with probability 0.3.  Drawing these by independent coin tosses would miss the
target; the cube method instead moves the vector of fractional probabilities through
the null-space of the balancing constraints, so that the expected number of words
and of documents stays exact at every step until the probabilities have become 0 or
1.  Only a small landing problem remains: at most two documents per block.

Blocks of a few thousand documents run in parallel.  The undecided documents of all
blocks form the input of the next pass, which has about a thousandth of the rows, and
so on until one block per source is left.  The landing there tries all ways to settle the
open documents and a few others, and takes the one nearest to the source's target.

Rows are taken by their own size, so null ids, repeated rows and repeated ids are
ordinary documents.  A null size counts as 0, and null is a source like any other,
last in order.  An empty table gives an empty result.  The same rows give the same
mix on every run.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.store import settled
from warung.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: Iterable[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words that each source should give.

    ``weights`` go to the sources by code point, null last.  The sources share
    ``share`` times all words in proportion to their weights, but none gives more
    than ``most`` times its own size; what is cut off there goes to the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, weights))
    left, target = share * sum(sizes.values()), {}
    open_ = set(order)
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * per_weight > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * per_weight for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def _flight(size: Sequence[float], chance: list[float], draw: Sequence[float]) -> list[int]:
    """Settle all but at most two of the fractional ``chance`` values in place.

    Three open documents at a time move along the direction that changes neither
    their summed chance nor their expected words, until one of them reaches 0 or 1.
    Returns the positions still open.
    """
    open_: list[int] = []
    for i, p in enumerate(chance):
        if not 1e-9 < p < 1 - 1e-9:
            chance[i] = round(p)
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (size[k] for k in open_)
        way = (c - b, a - c, b - a)
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - chance[k]) / w if w > 0 else chance[k] / -w for k, w in zip(open_, way) if w)
        down = min(chance[k] / w if w > 0 else (1 - chance[k]) / -w for k, w in zip(open_, way) if w)
        step = up if draw[i] * (up + down) < down else -down
        for k, w in zip(open_, way):
            moved = chance[k] + step * w
            chance[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [k for k in open_ if 0 < chance[k] < 1]
    return open_


def _land(size: np.ndarray, chance: np.ndarray, want: float, open_: list[int], free: np.ndarray, helpers: int = 12) -> None:
    """Settle the last open documents so that the words taken come nearest to ``want``.

    Up to ``helpers`` settled documents of all lengths may change with them: one long
    open document alone could leave its source far from the target.
    """
    settled_ = np.setdiff1d(free, open_)
    some = settled_[np.unique(np.linspace(0, len(settled_) - 1, min(helpers, len(settled_))).astype(int))] if len(settled_) else settled_
    move = np.concatenate([np.array(open_, int), some])
    choices = (np.arange(1 << len(move))[:, None] >> np.arange(len(move))) & 1
    rest = size @ chance - size[move] @ chance[move]
    miss = np.abs(choices @ size[move] + rest - want)
    changed = np.abs(choices - chance[move]).sum(1)
    chance[move] = choices[np.lexsort((changed, np.round(miss, 6)))[0]]


def _sample_block(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
        size, before = rows["size"].to_numpy(float), rows["chance"].to_numpy(float)
        chance = before.tolist()
        open_ = _flight(size.tolist(), chance, rows["draw"].tolist())
        if last:
            chance = np.array(chance)
            _land(size, chance, size @ before, open_, np.flatnonzero((before > 0) & (before < 1)))
        return rows.assign(chance=chance)
    return run


def balanced_mix(docs: DataFrame, keys: Sequence[str], size: Column, source: str = "source",
                 weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                 block_rows: int = 1000) -> DataFrame:
    """How often the mix takes each document.

    Returns the ``keys`` columns with ``size``, ``source_size``, ``target`` (both of
    the document's source) and ``copies``, one row for each row of ``docs``.
    ``weights`` are dealt to the sources in order and repeat.  One row per source
    goes through the driver.
    """
    spark = docs.sparkSession
    units = settled(docs.select(
        F.struct(*keys).alias("key"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.col(source).cast("string").alias("source")), "mixing")
    stats = {r["source"]: (r["words"], r["docs"]) for r in units.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    targets = source_targets({s: w for s, (w, _) in stats.items()}, itertools.cycle(weights), share, most)
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()),
                           T.StructField("target", T.DoubleType()), T.StructField("docs", T.LongType())])
    plan = F.broadcast(spark.createDataFrame([(s, w, targets[s], n) for s, (w, n) in stats.items()], schema))
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    # The draw depends on the row alone, so that a repeated task draws the same.
    state = (units.join(plan, units["source"].eqNullSafe(plan["source"])).drop(plan["source"])
             .withColumn("whole", F.floor(ratio).cast("int")).withColumn("chance", ratio - F.floor(ratio))
             .withColumn("hash", F.xxhash64("key", "size", F.lit(7)))
             .withColumn("draw", F.shiftrightunsigned("hash", 11) / float(1 << 53)))

    done, left = [], max((n for _, n in stats.values()), default=0)
    open_ = state
    while True:
        blocks = F.ceil(F.col("docs") / block_rows)
        last = left <= block_rows
        dealt = open_.withColumn("block", F.pmod(F.xxhash64("hash", F.lit(len(done))), blocks) if not last else F.lit(0))
        schema = dealt.schema
        passed = settled(dealt.groupBy("source", "block").applyInPandas(_sample_block(last), schema), "mixing")
        whole = F.col("chance").isin(0.0, 1.0)
        done.append(passed.where(whole))
        if last:
            break
        open_ = passed.where(~whole).drop("docs", "block")
        counts = open_.groupBy("source").agg(F.count("*").alias("docs"))
        left = counts.agg(F.max("docs")).first()[0] or 0
        counts = F.broadcast(counts.withColumnRenamed("source", "s"))
        open_ = open_.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    columns = [F.col("key")[k].alias(k) for k in keys]
    parts = [d.select(*columns, "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))
             for d in done]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def text_size(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return balanced_mix(docs, ["doc_id"], text_size()).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
