"""Running sums and positions in a global order, without a window over all rows.

An ordered window without partitions puts every row in one task.  Here the rows are
range-partitioned, each range is summed on its own, and a small table of range totals
gives every range its start.  The ranges are checkpointed, so they stay the same if a
stage is computed again after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warung.session import ensure_checkpoint_dir


def sums_before(df: DataFrame, groups: list[str], order: list[Column], **weights: Column) -> DataFrame:
    """``df`` with, for each name in ``weights``, the sum of that column over all earlier rows of the group.

    ``order`` must tell all rows of a group apart.  Rows that share a sort key up to its
    last column still spread over several ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(g).asc() for g in groups], *order)
              .withColumn("__range", F.spark_partition_id()).checkpoint(eager=True))
    # One row per group and range: at most groups plus partitions.
    starts = ranged.groupBy(*groups, "__range").agg(*(F.sum(w).alias(f"__{n}") for n, w in weights.items()))
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*groups, "__range", *(F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}") for n in weights))
    own = Window.partitionBy(*groups, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *(F.coalesce(F.sum(w).over(own), F.lit(0)).alias(n) for n, w in weights.items()))
    starts = starts.select(*(F.col(c).alias(f"__of_{c}" if c in groups else "__at" if c == "__range" else c) for c in starts.columns))
    same = F.col("__range") == F.col("__at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    joined = summed.join(F.broadcast(starts), same)
    return joined.select(*df.columns, *((F.col(n) + F.col(f"__{n}")).alias(n) for n in weights))


def positions(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with the position of each row in its group, from 1."""
    return sums_before(df, groups, order, **{name: F.lit(1)}).withColumn(name, F.col(name) + 1)


def count_better(df: DataFrame, measure: str, descending: bool = True, name: str = "better") -> DataFrame:
    """``df`` with the number of rows that are strictly better in ``measure``; equal rows have equal counts.

    Only distinct values with their counts are put in order.  Nulls are worse than any value.
    """
    order = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    counts = sums_before(values, [], [order], **{name: F.col("__n")}).select(F.col(measure).alias("__value"), name)
    return df.join(counts, F.col(measure).eqNullSafe(F.col("__value"))).drop("__value")
