"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile`` keeps every distinct value of a column in one final
task.  ``exact_quantiles`` instead brackets each target rank with a
``percentile_approx`` sketch (fixed memory), counts the values below the
bracket, and ranks only the values inside it.  The bracket holds about
``2 * n / accuracy`` values, so the one task that ranks them stays small while
the answer stays exact: linear interpolation between the order statistics at
position ``p * (n - 1)``.  A bracket that misses its rank (possible only for tiny
or degenerate inputs) steps to a 16x, then 256x wider bracket read from the same
sketch; only if all miss is the whole range ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _not_nan(c: str) -> F.Column:
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10_000) -> dict:
    """``{col: [q per prob]}`` from one pass of fixed-memory sketches."""
    aggs = [F.percentile_approx(_not_nan(c), probs, accuracy).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in cols}


_WIDENING = (1, 16, 256)


def _clamp(x: float) -> float:
    return min(1.0, max(0.0, x))


def between_values(p: float, n: int) -> float:
    """Where quantile ``p`` of ``n`` values lies, counted from 0; the usual linear interpolation."""
    return p * (n - 1)


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 100_000,
                    extra: list[F.Column] | None = None, position: Callable[[float, int], float] = between_values):
    """``{col: [q per prob]}`` with linear interpolation, exactly.

    ``position`` says where a quantile lies; one that gives whole numbers picks values of the table.

    Pass 1 counts values and builds one sketch per column, read at several
    bracket widths around every target; ``extra`` aggregates ride along in that
    pass and the first-pass row is returned with the result.  Pass 2 counts the values inside the
    brackets one by one and all others per gap between brackets, and adds the counts up in a small
    window per column.  A bracket that misses its rank moves to the next wider one (one
    more pass); the whole range is the last resort only.
    """
    base_margin = 2.0 / accuracy
    margins = [base_margin * w for w in _WIDENING]
    probe = sorted({_clamp(p + sign * m) for p in probs for m in margins for sign in (-1, 1)})
    first = df.agg(*[F.count(_not_nan(c)).alias(f"n_{i}") for i, c in enumerate(cols)],
                   *[F.percentile_approx(_not_nan(c), probe, accuracy).alias(f"s_{i}")
                     for i, c in enumerate(cols)], *(extra or [])).first()
    result = {c: [None] * len(probs) for c in cols}
    pending = []  # [col index, prob index, n, pos, brackets]
    for i, c in enumerate(cols):
        n = first[f"n_{i}"]
        if not n:
            continue
        sketch = dict(zip(probe, first[f"s_{i}"] or []))
        for j, p in enumerate(probs):
            brackets = [(sketch.get(_clamp(p - m)), sketch.get(_clamp(p + m))) for m in margins] + [(None, None)]
            pending.append([i, j, n, position(p, n), brackets])
    while pending:
        intervals = {}
        for i in {t[0] for t in pending}:
            merged = []
            for lo, hi in sorted((-math.inf if lo is None else lo, math.inf if hi is None else hi)
                                 for lo, hi in (t[4][0] for t in pending if t[0] == i)):
                if merged and lo <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], hi)
                else:
                    merged.append([lo, hi])
            intervals[i] = merged
        # A value inside a bracket is counted by itself, the others by the gap between brackets they lie in.
        cells = []
        for i, merged in intervals.items():
            v = _not_nan(cols[i])
            inside = reduce(Column.__or__, [(v >= lo) & (v <= hi) for lo, hi in merged])
            gap = reduce(Column.__add__, [F.when(v > hi, 2).otherwise(0) for _, hi in merged])
            cells.append(F.when(v.isNotNull(), F.struct(F.lit(i).alias("i"), (gap + F.when(inside, 1).otherwise(0)).alias("cell"),
                                                        F.when(inside, v).alias("v"))))
        counted = (df.select(F.explode(F.array(*cells)).alias("e")).where(F.col("e").isNotNull())
                   .groupBy("e.i", "e.cell", "e.v").agg(F.count(F.lit(1)).alias("cnt")))
        w = Window.partitionBy("i").orderBy("cell", "v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counted.withColumn("upto", F.sum("cnt").over(w))
        wanted = {i: sorted({r for t in pending if t[0] == i for r in (math.floor(t[3]), math.ceil(t[3]))}) for i in intervals}
        asked = F.create_map(*(x for i, ranks in wanted.items() for x in (F.lit(i), F.array(*map(F.lit, ranks)))))
        hit = F.exists(asked[F.col("i")], lambda r: (r >= F.col("upto") - F.col("cnt")) & (r < F.col("upto")))
        picked = ranked.where(F.col("v").isNotNull() & hit).select("i", "v", "cnt", "upto").collect()
        retry = []
        for i, j, n, pos, brackets in pending:
            found = [next((r.v for r in picked if r.i == i and r.upto - r.cnt <= at < r.upto), None)
                     for at in (math.floor(pos), math.ceil(pos))]
            if None in found:
                retry.append([i, j, n, pos, brackets[1:]])
            else:
                result[cols[i]][j] = found[0] + (pos - math.floor(pos)) * (found[1] - found[0])
        pending = retry
    return (result, first) if extra else result


def quantiles(df: DataFrame, cols: list[str], probs: list[float], exact: bool = True,
              accuracy: int | None = None) -> dict:
    if exact:
        return exact_quantiles(df, cols, probs, accuracy or 100_000)
    return approx_quantiles(df, cols, probs, accuracy or 10_000)
