"""Micro-batches as plain Parquet, and the current table read from them.

Every batch is appended to one table with its number in ``batch_id``; nothing is
overwritten.  The current row of a key is the one of its newest batch.  A batch that is
replayed after a restart appends equal rows with an equal number, which changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def append_to(table: str):
    """A ``foreachBatch`` function that appends each batch to ``table``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)
    return append


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has arrived yet


def latest_by_key(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For each key, the row of its newest batch."""
    others = [f.name for f in schema.fields if f.name not in keys]
    best = _read(spark, table, schema).groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
    return best.select(*keys, "row.*").select(*schema.names)


def latest_by_group(spark: SparkSession, table: str, group: str, schema: T.StructType) -> DataFrame:
    """For each group, all distinct rows of its newest batch; earlier ones are replaced as a whole."""
    newest = F.max("batch_id").over(Window.partitionBy(group))
    rows = _read(spark, table, schema).distinct().withColumn("newest", newest)
    return rows.where("batch_id = newest").select(*schema.names)
