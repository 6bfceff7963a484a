"""Column selection, renaming, pivots and grouped summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_matching(df: DataFrame, prefixes: tuple[str, ...] = (), contains: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns whose name starts with any prefix or contains any fragment."""
    keep = [c for c in df.columns
            if not any(c.startswith(p) for p in prefixes) and not any(s in c for s in contains)]
    return df.select(*keep)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, lower: bool = False) -> DataFrame:
    """Optionally lower-case every name, then rename by ``mapping`` (keys after lowering)."""
    out = df.toDF(*[c.lower() for c in df.columns]) if lower else df
    return out.withColumnsRenamed(mapping or {})


def group_mean_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of every numeric non-key column per group; other columns are skipped."""
    numeric = [f.name for f in df.schema.fields
               if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in numeric])


def weighted_count(df: DataFrame, keys: list[F.Column | str], weight: str, name: str = "n") -> DataFrame:
    """Sum of ``weight`` per group, 0 when every weight is NULL."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(weight), F.lit(0)).alias(name))


def pivot_count(df: DataFrame, index: str, column: str, value: str, values: list | None = None) -> DataFrame:
    """Non-null ``value`` counts with one column per ``column`` value; absent cells are 0.

    Passing ``values`` avoids the extra job that discovers them and bounds the width.
    """
    wide = df.groupBy(index).pivot(column, values).agg(F.count(value))
    return wide.na.fill(0, subset=[c for c in wide.columns if c != index])


def top_values(df: DataFrame, column: str, k: int = 5) -> list:
    """The ``k`` most frequent non-null values (ties to the smaller value); a distributed top-k."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return [r[column] for r in counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k).collect()]


def top_pivot_count(df: DataFrame, index: str, column: str, value: str, k: int = 5) -> DataFrame:
    """Pivot counts restricted to the ``k`` most frequent ``column`` values."""
    return pivot_count(df, index, column, value, top_values(df, column, k))


def unpivot_measures(df: DataFrame, ids: list[str], measures: list[str], key: str = "key",
                     value: str = "value") -> DataFrame:
    """Wide to long; NULL measures are kept as rows."""
    return df.unpivot(ids, measures, key, value)
