"""Products bought together, buyer scores and sales cleansing on small made-up rows."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from warung.operators.ranks import count_better, positions, sums_before
from warung.plans import baskets, retail


@pytest.mark.parametrize("block", [2, 200])
def test_pairs_match_a_plain_count(spark, block):
    pick = random.Random(1)
    rows = [(o, pick.randint(1, 12)) for o in range(40) for _ in range(pick.choice([1, 2, 3, 30]))]
    orders = collections.defaultdict(set)
    for order, product in rows:
        orders[order].add(product)
    shared = collections.Counter(pair for items in orders.values() for pair in itertools.permutations(items, 2))
    want = set()
    for p in {p for _, p in rows}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:5]
        want |= {(p, i, b, -n, -n / sum(p in items for items in orders.values())) for i, (n, b) in enumerate(best, 1)}
    lines = spark.createDataFrame([*rows, (999, 77), (None, 1), (5, None)], "order_id long, product_id long").repartition(3)
    assert {tuple(r) for r in baskets.bought_together(lines, block=block).collect()} == want


def test_equal_buyers_score_alike_and_the_best_score_five(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(9), 5), (1, day(9), 5), (2, day(9), 10), (3, day(2), None), (4, day(2), 1), (5, day(0), 1)]
    orders = spark.createDataFrame(rows, "buyer_id long, created_at timestamp_ntz, total int").withColumn("total", F.col("total").cast("decimal(18,2)"))
    found = {r.buyer_id: tuple(r)[1:] for r in baskets.buyer_segments(orders).collect()}
    assert found == {1: (0, 2, 10, 5, 5, 5), 2: (0, 1, 10, 5, 4, 5), 3: (7, 1, 0, 3, 4, 1), 4: (7, 1, 1, 3, 4, 3), 5: (9, 1, 1, 1, 4, 3)}
    assert baskets.buyer_segments(orders.limit(0)).count() == 0


def test_global_order_without_a_global_window(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", "b", None]), i, pick.choice([None, 1, 2, 3])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(5)
    for r in positions(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()]).collect():
        before = sum(g == r.g and (-(v or 0), i) < (-(r.v or 0), r.id) for g, i, v in rows)
        assert r.position == before + 1
    for r in count_better(df, "v").collect():
        assert r.better == sum((v or 0) > (r.v or 0) for _, _, v in rows)
    total = sums_before(df, [], [F.col("id").asc()], ids=F.col("id")).agg(F.max("ids")).first()[0]
    assert total == sum(range(299))


def test_cleansing_sales_twice_changes_nothing(spark):
    schema = ("order_id long, order_status string, order_date date, customer string, sales decimal(18,2), "
              "discount_value decimal(18,4), product_sub_category string, product_category string")
    line = lambda i, status, name: (i, status, None, name, None, None, "x", None)
    rows = [line(1, " ORDER finished ", "Ana  Li"), line(1, "Order Finished", " ana li "), line(2, "lost", "ANA LI"),
            line(3, None, "ana li"), line(3, None, "ana li"), line(4, "order returned", "Élan"), line(5, "", "élan"), line(6, " x ", "elan")]
    clean = retail.cleanse_sales(spark.createDataFrame(rows, schema).repartition(3))
    found = sorted((r.order_id, r.order_status, r.customer) for r in clean.collect() if r.order_status is not None)
    assert found == [(1, "Order Finished", "ana li"), (2, "lost", "ana li"), (4, "Order Returned", "Élan"), (5, "", "Élan"), (6, " x ", "elan")]
    assert clean.where("order_status is null").count() == 1
    again = retail.cleanse_sales(clean)
    assert again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0


def test_cleansing_sales_moves_each_line_once(spark):
    schema = ("order_id long, order_status string, order_date date, customer string, sales decimal(18,2), "
              "discount_value decimal(18,4), product_sub_category string, product_category string")
    names = ["Toko Umum"] * 30 + ["TOKO umum"] * 20 + ["Budi", None, None, ""]
    rows = [(i % 25, None, None, name, None, None, "x", None) for i, name in enumerate(names)]
    orders = spark.createDataFrame(rows, schema).repartition(3)
    clean = retail.cleanse_sales(orders)
    assert "Exchange hashpartitioning(order_id" not in clean._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.order_id, r.customer or "none") for r in clean.where("customer <> '' or customer is null").collect())
    assert found == sorted([(i, "Toko Umum") for i in range(25)] + [(0, "Budi"), (1, "none"), (2, "none")])
    assert clean.where("customer = ''").count() == 1 and retail.cleanse_sales(orders.limit(0)).count() == 0


def test_lines_of_a_common_customer_are_dealt_over_tasks(spark):
    rows = [(i, "Toko Umum" if i % 3 else "TOKO UMUM") for i in range(300)] + [(i, "budi") for i in range(4)]
    spelt = retail.one_spelling(spark.createDataFrame(rows, "id int, name string"), "name", ["id"], together=50)
    found = spelt.collect()
    assert sorted((r.id, r.name) for r in found) == sorted((i, "budi" if name == "budi" else "Toko Umum") for i, name in rows)
    assert len({r["__part"] for r in found if r.name == "Toko Umum"}) == 6
    assert {r["__part"] for r in found if r.name == "budi"} == {0}
