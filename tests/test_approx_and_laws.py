"""Approximate queries stay within their error bounds; model reports obey their laws."""

import bisect

from pyspark.sql import functions as F

from tests.helpers import data_dir
from warung.plans import churn, loans, market, retail, subscribers
from warung.sources.schemas import SUBSCRIBER_NUMERIC
from warung.sources.tables import read_table


def _within(est, exact):
    return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approximate_distinct_counts(spark):
    base = data_dir("sf0.01")
    exact = {r.years: r.number_of_customer for r in retail.run_yearly_customers(spark, base).collect()}
    approx = {r.years: r.number_of_customer for r in retail.run_yearly_customers_approx(spark, base).collect()}
    assert exact.keys() == approx.keys() and all(_within(approx[y], exact[y]) for y in exact)
    orders = read_table(spark, base, "market_orders")
    truth = {r.tahun_bulan: (r.b, r.s) for r in orders.groupBy(
        (F.year("created_at") * 100 + F.month("created_at")).alias("tahun_bulan")).agg(
        F.count_distinct("buyer_id").alias("b"), F.count_distinct("seller_id").alias("s")).collect()}
    for r in market.run_monthly_buyers_approx(spark, base).collect():
        assert _within(r.buyers, truth[r.tahun_bulan][0]) and _within(r.sellers, truth[r.tahun_bulan][1])
    assert len(truth) == market.run_monthly_buyers_approx(spark, base).count()


def _rank_ok(sorted_vals, value, p):
    n = len(sorted_vals)
    lo, hi = bisect.bisect_left(sorted_vals, value), bisect.bisect_right(sorted_vals, value)
    target = p * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approximate_describe_ranks(spark):
    base = data_dir("sf0.01")
    raw = read_table(spark, base, "subscribers_raw")
    exact = {r.column_name: r for r in subscribers.run_describe(spark, base).collect()}
    for r in subscribers.run_describe_approx(spark, base).collect():
        vals = sorted(x[0] for x in raw.select(r.column_name).dropna().collect())
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert abs(r.mean - e.mean) <= 1e-9 * abs(e.mean) and abs(r.std - e.std) <= 1e-9 * abs(e.std)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, p)
    assert set(exact) == set(SUBSCRIBER_NUMERIC)


def test_approximate_imputation_values(spark):
    base = data_dir("sf0.01")
    train = read_table(spark, base, "loan_train")
    exact = {r.column_name: r for r in loans.run_imputation_values(spark, base).collect()}
    for r in loans.run_imputation_values_approx(spark, base).collect():
        assert r.kind == exact[r.column_name].kind and r.mode == exact[r.column_name].mode
        if r.kind == "median" and r.median is not None:
            vals = sorted(float(x[0]) for x in train.select(r.column_name).dropna().collect())
            assert _rank_ok(vals, r.median, 0.5)


def test_churn_reports_obey_their_laws(spark):
    base = data_dir("sf0.01")
    cm = churn.run_confusion_matrices(spark, base).collect()
    assert len(cm) == 3 * 2 * 4
    per_class = {}
    for r in cm:
        per_class.setdefault((r.split, r.actual), set()).add(
            sum(x.rows for x in cm if (x.model, x.split, x.actual) == (r.model, r.split, r.actual)))
    assert all(len(v) == 1 for v in per_class.values())
    test_rows = {a: next(iter(per_class[("test", a)])) for a in (0, 1)}
    majority = max(test_rows.values()) / sum(test_rows.values())
    comparison = churn.run_model_comparison(spark, base).collect()
    assert sorted(r.rank for r in comparison) == [1, 2, 3]
    for r in comparison:
        assert 0 <= r.train_accuracy <= 1 and r.test_accuracy > majority - 0.02
        assert abs(r.gap - (r.train_accuracy - r.test_accuracy)) < 1e-12
    metrics = churn.run_training(spark, base).collect()
    assert len(metrics) == 12
    for r in metrics:
        assert r.support == next(iter(per_class[(r.split, r["class"])]))


def test_saved_churn_model_scores_like_the_original(spark):
    base = data_dir("sf0.01")
    scored = churn.run_save_and_score(spark, base)
    preds = spark.read.parquet(churn.fitted_run(spark, base)["predictions"]).filter(F.col("model") == "logistic")
    joined = scored.join(preds.select("customerID", F.col("prediction").cast("int").alias("before")), "customerID")
    assert joined.count() == scored.count() == churn.clean_subscribers(spark, base).count()
    assert joined.filter(F.col("prediction") != F.col("before")).count() == 0


def test_credit_models_beat_the_base_rate(spark):
    base = data_dir("sf0.01")
    split = loans.run_train_valid_split(spark, base).filter(F.col("split") == "valid")
    zero_share = split.select(F.avg((F.col("TARGET") == 0).cast("double"))).first()[0]
    rows = loans.run_model_comparison(spark, base).collect()
    assert {r.model for r in rows} == {"logistic", "random_forest"}
    assert all(r.valid_accuracy >= zero_share - 0.01 for r in rows)
