"""Risk deciles, feature drift and the bound on training rows against plain versions on made-up rows."""

import math
import random
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from warung.plans import loans


def plain_drift(train, score):
    total = 0
    numbers = sorted(v for v in train if isinstance(v, float) and not math.isnan(v))
    edges = {next(v for v in numbers if 10 * sum(w <= v for w in numbers) >= k * len(numbers)) for k in range(1, 10)} if numbers else set()

    def bin_of(v):
        return v if isinstance(v, str) else None if v is None or math.isnan(v) else sum(e < v for e in edges)
    bins = [list(map(bin_of, train)), list(map(bin_of, score))]
    for b in {*bins[0], *bins[1]}:
        t, s = (max(own.count(b) / len(own), 0.0001) for own in bins)
        total += (s - t) * math.log(s / t)
    return total


def test_drift_matches_a_plain_count(spark):
    pick = random.Random(4)
    draw = lambda n, top: [(i, 0, pick.choice([None, float("nan"), *map(float, range(top))]), pick.choice([None, "", "a", "A", "b" * (top % 2)]), None)
                           for i in range(n)]
    train, score = draw(107, 8), draw(60, 13)
    schema = "SK_ID_CURR long, TARGET int, x double, c string, empty double"
    make = lambda rows: spark.createDataFrame(rows, schema)
    found = {r.column_name: r.psi for r in loans.feature_drift(make(train), make(score).drop("TARGET")).collect()}
    assert found == pytest.approx({"x": plain_drift([r[2] for r in train], [r[2] for r in score]),
                                   "c": plain_drift([r[3] for r in train], [r[3] for r in score]), "empty": 0})
    same = loans.feature_drift(make(train), make(train)).collect()
    assert [r.psi for r in same] == [0, 0, 0]


def test_deciles_and_area_match_a_plain_count(spark):
    pick = random.Random(5)
    rows = [(i, pick.randint(0, 1), pick.randint(0, 6) / 8) for i in range(43)]
    parts = spark.createDataFrame(rows, "SK_ID_CURR long, label int, p double").withColumn("split", F.lit("valid"))
    # A stand-in model whose probability is the column p.
    model = SimpleNamespace(transform=lambda df: df.withColumn("probability", array_to_vector(F.array(1 - F.col("p"), "p"))))
    found = loans.risk_deciles(parts, {"parts": parts, "fills": {}, "logistic": model, "random_forest": model})
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    pairs = [(b[2] > g[2]) + (b[2] == g[2]) / 2 for b in rows if b[1] for g in rows if not g[1]]
    deciles = [1 + 10 * i // 43 for i in range(43)]
    for r in found.where("model = 'logistic'").collect():
        assert (r.rows, r.defaults) == (deciles.count(r.decile), sum(o[1] for o, d in zip(order, deciles) if d == r.decile))
        assert r.captured == pytest.approx(sum(o[1] for o, d in zip(order, deciles) if d <= r.decile) / sum(r[1] for r in rows))
        assert r.auc == pytest.approx(sum(pairs) / len(pairs))
    one_class = parts.withColumn("label", F.lit(0))
    r = loans.risk_deciles(one_class, {"parts": one_class, "fills": {}, "logistic": model, "random_forest": model}).first()
    assert r.captured is None and r.auc is None
