"""Profiling operators: the tables behind shape, null, describe, value-count and box views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.operators.quantiles import exact_quantiles, quantiles
from warung.session import ensure_checkpoint_dir


def _is_missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _long_of(row, names: list[str], cols: list[str]) -> list[tuple]:
    return [(c, row[n]) for c, n in zip(cols, names)]


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, null_count`` (NaN counts as null).

    A single aggregate pass over the table, then an in-plan unpivot.
    """
    cols = df.columns
    agg = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', {i + 1}, c{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, position, null_count)")


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, null_count, has_nulls``, most nulls first."""
    return (null_counts(df)
            .select("column_name", "null_count", (F.col("null_count") > 0).alias("has_nulls"), "position")
            .orderBy(F.col("null_count").desc(), "position").drop("position"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, position, column_name, data_type, non_null, rows`` in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    stack = ", ".join(f"{i + 1}, '{c}', '{types[c]}', c{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"'{table_name}' AS table_name", "_rows AS rows",
                          f"stack({len(cols)}, {stack}) AS (position, column_name, data_type, non_null)") \
        .select("table_name", F.col("position").cast("int"), "column_name", "data_type",
                F.col("non_null").cast("long"), F.col("rows").cast("long"))


def describe_numeric(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (non-null values)."""
    spark = df.sparkSession
    aggs = [e for i, c in enumerate(cols) for e in (
        F.count(F.col(c)).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
        F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"))]
    if exact:
        q, moments = exact_quantiles(df, cols, [0.25, 0.5, 0.75], extra=aggs)
    else:
        moments = df.agg(*aggs, *[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)),
                                                      [0.25, 0.5, 0.75], 10_000)
                                  .alias(f"q{i}") for i, c in enumerate(cols)]).first()
        q = {c: list(moments[f"q{i}"]) if moments[f"q{i}"] is not None else [None] * 3 for i, c in enumerate(cols)}
    rows = [(c, moments[f"n{i}"], moments[f"m{i}"], moments[f"s{i}"], moments[f"lo{i}"],
             *[None if v is None else float(v) for v in q[c]], moments[f"hi{i}"]) for i, c in enumerate(cols)]
    schema = ("column_name string, count bigint, mean double, std double, min double, q25 double, "
              "q50 double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """Quartiles, fences, whiskers (furthest values inside the fences) and outlier counts."""
    spark = df.sparkSession
    q = quantiles(df, cols, [0.25, 0.75], exact=exact)
    fences = {}
    for c in cols:
        q1, q3 = q[c]
        if q1 is not None:
            iqr = q3 - q1
            fences[c] = (q1, q3, iqr, q1 - k * iqr, q3 + k * iqr)
    aggs = []
    for i, c in enumerate(cols):
        if c not in fences:
            aggs += [F.lit(None).alias(f"wl{i}"), F.lit(None).alias(f"wh{i}"), F.lit(0).alias(f"o{i}")]
            continue
        lo, hi = fences[c][3], fences[c][4]
        v = F.col(c).cast("double")
        aggs += [F.min(F.when(v >= lo, v)).alias(f"wl{i}"), F.max(F.when(v <= hi, v)).alias(f"wh{i}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"o{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        f = fences.get(c, (None,) * 5)
        out.append((c, *f, row[f"wl{i}"], row[f"wh{i}"], row[f"o{i}"]))
    schema = ("column_name string, q1 double, q3 double, iqr double, lower_fence double, upper_fence double, "
              "lower_whisker double, upper_whisker double, outliers bigint")
    return spark.createDataFrame(out, schema)


def unpivot_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long ``column_name, value`` (values as strings) for the given columns."""
    return (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("string").alias("value")) for c in cols])).alias("e"))
            .select("e.column_name", "e.value"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, value, rows`` for every non-null value; one shuffle for all columns."""
    long = unpivot_values(df, cols)
    return (long.filter(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def counts_by_class(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """``column_name, value, <label>, rows`` for every non-null value."""
    long = df.unpivot([label], [F.col(c).cast("string").alias(c) for c in cols], "column_name", "value")
    return (long.filter(F.col("value").isNotNull()).groupBy("column_name", "value", label)
            .agg(F.count(F.lit(1)).alias("rows")))


def class_share(df: DataFrame, label: str) -> DataFrame:
    """``<label>, rows, share`` where shares add up to 1."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy(F.lit(1))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(total))


def histogram_by_class(df: DataFrame, cols: list[str], label: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over each class's own range; the last bin is closed.

    Class ranges come from one aggregate, written once as a checkpoint (one row per
    column and class) and joined back: broadcast after a row count, else shuffled.
    Counts are one aggregate; empty bins come from a spine.
    """
    ensure_checkpoint_dir(df.sparkSession)
    long = (df.unpivot([label], [F.col(c).cast("double").alias(c) for c in cols], "column_name", "v")
            .filter(F.col("v").isNotNull() & ~F.isnan("v")))
    ranges = (long.groupBy("column_name", label).agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
              .withColumn("lo0", F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")))
              .withColumn("hi0", F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")))
              .withColumn("width", (F.col("hi0") - F.col("lo0")) / bins)
              .checkpoint(eager=True))
    binned = (long.join(ranges, ["column_name", label])
              .withColumn("bin", F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("width")).cast("int") + 1,
                                         F.lit(bins))))
    counts = binned.groupBy("column_name", label, "bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = ranges.select("column_name", label, "lo0", "hi0", "width",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, ["column_name", label, "bin"], "left")
            .select("column_name", label, "bin",
                    (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
                    F.when(F.col("bin") == bins, F.col("hi0"))
                    .otherwise(F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
