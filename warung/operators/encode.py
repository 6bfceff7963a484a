"""Dense-rank encoding of column values that scales past one task.

A global rank normally needs an unpartitioned window (one task for all data).
Here the distinct values are range-partitioned, each range is ranked locally,
and a small table of per-range counts gives every range its offset.  The
range-partitioned distinct values are checkpointed to the shared work folder, so
partition numbers stay fixed even if a stage is recomputed after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.session import ensure_checkpoint_dir

#: Codes that are looked up in memory at most (about 15 MB on each executor).
CODES_IN_MEMORY = 100_000


def long_values(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """``id, column_name, num, str``: numbers in ``num`` (ordered numerically), text in ``str``.

    Whole numbers too large for a double to tell apart also get their digits, offset to
    be positive and padded to sort as text, in ``str``.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    whole = {f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)}

    def text(c: str) -> F.Column:
        if c not in numeric:
            return F.col(c).cast("string")
        if c not in whole:
            return F.lit(None).cast("string")
        digits = F.lpad((F.col(c).cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
        return F.when(~F.col(c).between(-(1 << 53), 1 << 53), digits)

    elems = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
                      text(c).alias("str"))
             for c in cols]
    return df.select(id_col, F.explode(F.array(*elems)).alias("e")).select(id_col, "e.*")


def dense_codes(values: DataFrame, partitions: int | None = None) -> DataFrame:
    """``column_name, num, str, code``: 0-based dense rank of each distinct non-null value per column."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = (values.select("column_name", "num", "str")
                .filter(F.col("num").isNotNull() | F.col("str").isNotNull()).distinct())
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (distinct.repartitionByRange(n_parts, "column_name", F.col("num").asc_nulls_first(),
                                          F.col("str").asc_nulls_first())
              .withColumn("pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("column_name", "pid").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    local = Window.partitionBy("column_name", "pid").orderBy(F.col("num").asc_nulls_first(),
                                                              F.col("str").asc_nulls_first())
    ranked = ranged.withColumn("local", F.row_number().over(local) - 1)
    return (ranked.join(F.broadcast(offsets), ["column_name", "pid"])
            .select("column_name", "num", "str", (F.col("local") + F.col("offset")).cast("int").alias("code")))


def _value_key() -> F.Column:
    """One text key per non-null value: numbers in canonical form (-0.0 as 0.0), else the text."""
    num = F.when(F.col("num") == 0, F.lit(0.0)).otherwise(F.col("num"))
    return F.when(num.isNotNull() | F.col("str").isNotNull(), F.concat_ws("|", num.cast("string"), "str"))


def _few_valued(codes: DataFrame, cols: list[str], most: int) -> list[str]:
    """The columns with the fewest values, as many as have at most ``most`` codes together."""
    sizes = {r.column_name: r["count"] for r in codes.groupBy("column_name").count().collect()}
    few, total = [], 0
    for c in sorted(cols, key=lambda c: sizes.get(c, 0)):
        total += sizes.get(c, 0)
        if total <= most:
            few.append(c)
    return few


def rank_encode_long(df: DataFrame, id_col: str, cols: list[str], most: int = CODES_IN_MEMORY) -> DataFrame:
    """``id, column_name, code`` for every row and column; NULL values get a NULL code.

    Columns with few values look their codes up in memory, at most ``most`` codes at any
    table size; only the values of the others are shuffled.  There, a value held by a large
    share of the rows makes one large join partition, which adaptive execution splits.
    """
    codes = dense_codes(long_values(df, id_col, cols)).withColumn("vkey", _value_key()).select("column_name", "vkey", "code")
    few = _few_valued(codes, cols, most)

    def coded(some: list[str], in_memory: bool) -> DataFrame:
        long = long_values(df, id_col, some).withColumn("vkey", _value_key())
        own = codes.where(F.col("column_name").isin(some))
        return (long.join(F.broadcast(own) if in_memory else own, ["column_name", "vkey"], "left")
                .select(id_col, "column_name", "code"))

    many = [c for c in cols if c not in few]
    parts = [coded(some, some is few) for some in (few, many) if some]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def value_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, value, code`` for string columns in binary order (a label encoding)."""
    long = long_values(df.withColumn("_id", F.lit(0)), "_id", cols)
    return dense_codes(long).select("column_name", F.col("str").alias("value"), "code")
