import pytest
"""Splits, fitted models and persistence."""

import tempfile
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.helpers import data_dir
from warung.functions.hashing import split_label
from warung.models import estimators, forests
from warung.plans import loans
from warung.sources.tables import read_table


def test_split_is_partition_independent_and_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = df.repartition(3).select("k", split_label(42, F.col("k"), 0.3).alias("s"))
    b = df.repartition(11).select("k", split_label(42, F.col("k"), 0.3).alias("s"))
    assert a.exceptAll(b).count() == 0
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert sum(counts.values()) == 5000 and 0.27 < counts["test"] / 5000 < 0.33


def test_md5_bucket_example(spark):
    import hashlib
    row = spark.createDataFrame([("45123456789",)], "id string").select(
        split_label(42, F.col("id"), 0.3).alias("s")).first()
    h = int(hashlib.md5(b"42:45123456789").hexdigest()[:8], 16) % 10000
    assert row.s == ("test" if h < 3000 else "train")


def test_credit_submission_has_every_id_once(spark):
    base = data_dir("sf0.01")
    sub = loans.run_scoring_submission(spark, base)
    score = read_table(spark, base, "loan_score")
    assert sub.count() == score.count() == sub.select("SK_ID_CURR").distinct().count()
    assert set(r.TARGET for r in sub.select("TARGET").distinct().collect()) <= {0, 1}
    assert sub.join(score, "SK_ID_CURR", "left_anti").count() == 0


def test_exact_split_size_and_stability(spark):
    from warung.operators.split import split_train_test
    df = spark.range(0, 7777).select(F.col("id").cast("string").alias("k"))
    a = split_train_test(df.repartition(3), "k", 0.3, seed=42, exact=True)
    b = split_train_test(df.repartition(9), "k", 0.3, seed=42, exact=True)
    assert a.filter(F.col("split") == "test").count() == 2334      # ceil(7777 * 0.3)
    assert a.exceptAll(b).count() == 0 and a.count() == 7777
    approx = split_train_test(df, "k", 0.3, seed=42)
    assert approx.select("split").distinct().count() == 2


def test_report_averages(spark):
    from warung.models.metrics import report_averages
    report = spark.createDataFrame([("a", 0, 0.5, 1.0, 0.6, 3), ("a", 1, 1.0, 0.0, 0.2, 1)],
                                   "model string, class int, precision double, recall double, f1 double, support long")
    got = {r["average"]: tuple(r)[2:] for r in report_averages(report, ["model"]).collect()}
    assert got["macro"] == pytest.approx((0.75, 0.5, 0.4, 4))
    assert got["weighted"] == pytest.approx((0.625, 0.75, 0.5, 4))


def test_forest_is_fitted_a_few_trees_at_a_time(spark, tmp_path, monkeypatch):
    groups, fit = [], estimators.random_forest
    monkeypatch.setattr(estimators, "random_forest", lambda trees, seed, **rest: groups.append((trees, seed)) or fit(trees, seed=seed, **rest))
    rows = [(i, float(i % 3 == 0), Vectors.dense(i % 3, i % 7)) for i in range(200)]
    table = spark.createDataFrame(rows, ["id", "label", "features"])
    found = forests.forest_predictions(table, table, ["id", "label"], str(tmp_path / "votes"), 7, 1, rows_at_once=600, max_depth=5).collect()
    assert [trees for trees, _ in groups] == [3, 3, 1] and len({seed for _, seed in groups}) == 3
    assert len(found) == 200 and all(r.prediction == r.label for r in found)
