"""CSV and JSON-document sources and the CSV/Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.sources.schemas import CASE_FEED


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV; types are inferred only when no schema is given.

    Splittable: large files are read in parallel by byte ranges.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
    if null_tokens:
        reader = reader.option("nullValue", null_tokens[0])
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    for token in null_tokens[1:]:
        df = df.replace(token, None)
    return df


def scan_csv_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       sep: str = ";") -> DataFrame:
    """Semicolon-separated exports."""
    return scan_csv(spark, path, schema=schema, sep=sep)


def scan_csv_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV whose quoted fields hold newlines and commas (such as postal addresses).

    Multi-line records cannot be split by byte range, so each file is one task;
    land such exports as many files for parallelism.
    """
    return (spark.read.option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """One row per landed JSON document.

    ``multiline=True`` reads each file as one (possibly pretty-printed) document,
    so a file is one task; ``multiline=False`` reads JSON lines, which split by
    byte range.  Unreadable documents keep their text in ``_corrupt_record`` when
    the schema declares it.
    """
    return (spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").schema(schema).json(path))


def scan_case_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed case documents, one file each, in folders named for what was known when they were fetched.

    A document lies at ``kind=<kind>/region=<region>/fetched_at=<time>/doc_id=<id>/``; the
    columns come from these names with declared types, and ``body`` is the file's whole text
    but for the line break that ends the file.
    """
    known = T.StructType([f for f in CASE_FEED.fields if f.name != "body"])
    schema = T.StructType([T.StructField("value", T.StringType()), *known.fields])
    files = spark.read.schema(schema).text(path, wholetext=True)
    return files.select(*known.names, F.regexp_replace("value", r"\n\z", "").alias("body")).select(CASE_FEED.names)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a folder of CSV part files with a header row; spaces in values are kept.

    An existing folder at ``path`` is an error, never replaced.
    """
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a Parquet table (a folder of parts); an existing folder at ``path`` is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
