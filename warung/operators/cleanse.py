"""Cleansing operators: id checks, latest row per key, imputation, capping, recoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.operators.quantiles import quantiles


def valid_id(col: str, pattern: str = r"45[0-9]{9}", full_match: bool = False) -> F.Column:
    """True when the id starts with ``pattern`` (or is exactly it with ``full_match``)."""
    regex = "^" + pattern + ("$" if full_match else "")
    return F.coalesce(F.col(col).rlike(regex), F.lit(False))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, tiebreak: list[str] | None = None) -> DataFrame:
    """The row with the largest ``order_col`` per key.

    A ``max_by`` aggregate, not a sorted window: partial aggregation keeps one
    candidate row per key and task before the shuffle, so a key with very many
    rows costs no more than one with a few.  Rows tied on ``order_col`` are decided
    by the largest ``tiebreak`` columns; without them the choice is arbitrary.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(order_col), *[F.col(c) for c in (tiebreak or [])]) if tiebreak else F.col(order_col)
    agg = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_row"))
    return agg.select(*keys, "_row.*").select(*df.columns)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    return df.na.fill(values)


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs with fitted literal values (medians, modes) column by column.

    A fractional value turns a column of whole numbers into doubles, so that it is kept.
    """
    def kind(c: str, v) -> T.DataType:
        own = df.schema[c].dataType
        return T.DoubleType() if isinstance(own, T.IntegralType) and isinstance(v, float) and v % 1 else own

    return df.withColumns({c: F.coalesce(F.col(c).cast(kind(c, v)), F.lit(v).cast(kind(c, v)))
                           for c, v in values.items() if v is not None})


def medians(df: DataFrame, cols: list[str], exact: bool = True) -> dict:
    """Interpolated median of each column's non-null values."""
    q = quantiles(df, cols, [0.5], exact=exact)
    return {c: q[c][0] for c in cols}


def modes(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value per column, ties to the smallest.

    One shuffle of (column, value) counts for all columns together, then a
    ranking inside each column, so no column's values travel to the driver.
    """
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                                          for c in cols])).alias("e")).select("e.k", "e.v").filter(F.col("v").isNotNull())
    counts = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("v"))
    found = {r.k: r.v for r in best.collect()}
    return {c: found.get(c) for c in cols}


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5, exact: bool = True) -> dict:
    """``{col: (q1, q3, lower_fence, upper_fence)}`` from interpolated quartiles."""
    q = quantiles(df, cols, [0.25, 0.75], exact=exact)
    out = {}
    for c in cols:
        q1, q3 = q[c]
        if q1 is None:
            out[c] = (None, None, None, None)
            continue
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def cap_outliers(df: DataFrame, fences: dict) -> DataFrame:
    """Values beyond a fence become the fence; NULL stays NULL; no row is dropped."""
    exprs = {}
    for c, (_, _, lo, hi) in fences.items():
        if lo is None:
            continue
        col = F.col(c)
        exprs[c] = F.when(col > F.lit(hi), F.lit(hi)).when(col < F.lit(lo), F.lit(lo)).otherwise(col)
    return df.withColumns(exprs)


def standardize_values(df: DataFrame, mapping: dict[str, str], cols: list[str] | None = None) -> DataFrame:
    """Whole-cell replacement in every string column (or in ``cols``)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.replace(mapping, subset=cols)
