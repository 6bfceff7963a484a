"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from warung.session import run_dir


#: Settings while a table is written: free its shuffle files at once, and hand whole texts to Python in small batches.
_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def settled(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    This cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of computing the rows again.  Every call uses a new folder.  The
    shuffle files behind ``df`` go as soon as it is written, so a chain of steps needs
    the disk of its largest step only.  ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{uuid.uuid4().hex}"
    before = {key: spark.conf.get(key, None) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
