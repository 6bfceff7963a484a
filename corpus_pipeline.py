"""Corpus preparation from raw documents to a training mix.

Stages run in order, each on all that the one before has kept:

1. quality rules reject poor documents;
2. of each group of near duplicates one document stays;
3. passages that repeat earlier documents are cut out;
4. documents that hold benchmark passages go;
5. sources are mixed to their target weights.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which ``run``
writes as Parquet and reads again as the next stage's ``docs``.  All stages but the last
return the columns they were given, whatever their names; the last adds ``mix_copies``.

Stages judge rows, not ids: each gives its rows a key of their own first, so rows
without an id, and rows that repeat one, are treated like any others.  An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.llm.decontamination import benchmark_leaks
from warung.llm.mixing import balanced_mix, text_size
from warung.llm.near_duplicates import near_duplicates
from warung.llm.quality_rules import judge_quality
from warung.llm.repeated_passages import remove_repeats
from warung.llm.store import settled
from warung.sources.tables import read_table


ROW = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written so that the keys stay if a step is computed again."""
    return settled(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-pipeline")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows whose key is not in ``gone``, without their keys."""
    return rows.join(gone.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge_quality(docs.select("text", F.struct(*docs.columns).alias("own"))).where("kept").select("own.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near duplicates."""
    rows = keyed(docs)
    return without(rows, near_duplicates(rows, doc_id=ROW).where(f"{ROW} <> component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier rows; those with no word left go."""
    cut = remove_repeats(keyed(docs), doc_id=ROW, result="__cut")
    changed, text = F.col("__cut.n_removed") > 0, F.col("__cut.text")
    own = {"text": F.when(changed, text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    left = cut.where(~changed | (F.col("__cut.n_removed") < F.col("__cut.n_words")))
    return left.select(*(own.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = keyed(docs)
    return without(rows, benchmark_leaks(rows, read_table(spark, sf_dir, "benchmark"), doc_id=ROW))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix, with ``mix_copies``: how often each is taken."""
    rows = keyed(docs)
    taken = balanced_mix(rows, [ROW], text_size()).where("copies > 0").select(ROW, F.col("copies").alias("mix_copies"))
    return rows.join(taken, ROW).drop(ROW)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
