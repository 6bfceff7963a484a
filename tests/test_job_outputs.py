"""Side outputs the jobs promise: set-aside rows, quarantine reasons, CSV header."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir
from warung.plans import cases, loans, subscribers
from warung.sources.tables import read_table


def test_cleansing_sets_aside_invalid_ids(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="clean-")
    paths = subscribers.cleansing_job(spark, base, out)
    raw = read_table(spark, base, "subscribers_raw")
    assert_same_rows(spark.read.parquet(paths["invalid_ids"]).collect(),
                     raw.filter(~subscribers.id_is_valid()).collect())
    clean = spark.read.parquet(paths["clean"])
    assert clean.filter(~subscribers.id_is_valid()).count() == 0
    assert clean.count() == clean.select("customerID").distinct().count()
    assert clean.filter(F.col("Churn").isNull() | F.col("tenure").isNull()).count() == 0
    assert clean.filter(F.col("gender").isin("Wanita", "Laki-Laki") | (F.col("Churn") == "Churn")).count() == 0


def test_case_ingest_quarantines_unreadable_documents(spark):
    base = data_dir("odd")
    paths = cases.ingest_job(spark, base, tempfile.mkdtemp(prefix="ingest-"))
    bad = spark.read.parquet(paths["quarantine"])
    feed = read_table(spark, base, "case_feed").filter(F.col("kind") == "region")
    assert bad.filter(F.col("reason").isNull()).count() == 0
    truncated = feed.filter(~F.col("body").endswith("}"))
    assert truncated.join(bad, "doc_id", "left_anti").count() == 0
    assert bad.count() + feed.join(bad, "doc_id", "left_anti").count() == feed.count()
    assert spark.read.parquet(paths["quality"]).count() == feed.filter(F.col("region").isNotNull()) \
        .select("region").distinct().count()


def test_submission_csv_has_header(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="sub-") + "/submission"
    loans.scoring_job(spark, os.path.join(base, "loan_train.parquet"), os.path.join(base, "loan_score.parquet"), out)
    parts = [p for p in glob.glob(out + "/part-*.csv") if os.path.getsize(p) > 0]
    assert parts
    for p in parts:
        with open(p) as f:
            assert f.readline().strip() == "SK_ID_CURR,TARGET"
