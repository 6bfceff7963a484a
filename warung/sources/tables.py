"""Parquet table access with declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of parts).  Reading
with the declared schema keeps column pruning and filter pushdown intact while
making types independent of whatever writer produced the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from warung.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; known tables use their declared schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def table_version(table: DataFrame) -> str:
    """A key of the files that make up a table now; it changes when files are added or removed."""
    files = sorted(table.inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
