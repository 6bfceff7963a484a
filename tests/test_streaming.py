"""Streaming jobs: several batches, a stop and restart, late rows and replays."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import assert_same_rows, data_dir
from warung.plans import cases, market, retail, subscribers
from warung.sources.tables import read_table
from warung.streaming import jobs


def _land(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named <name>-<i>.parquet into ``folder``; returns the slices."""
    slices = df.withColumn("_slice", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        slices.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path + ".tmp")
        part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", part), path)
    return parts


def _run_in_two_stops(spark, df, name, runner):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    _land(df, staged, name, 4)
    files = sorted(os.listdir(staged))
    ckpt, table = os.path.join(work, "ckpt"), os.path.join(work, "table")
    for f in files[:2]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    runner(landing, ckpt, table).collect()
    for f in files[2:]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    first = runner(landing, ckpt, table).collect()
    replay = runner(landing, ckpt, table).collect()
    return first, replay


def test_retail_stream_restart_equals_batch(spark):
    base = data_dir("sf0.01")
    orders = read_table(spark, base, "retail_orders")
    got, replay = _run_in_two_stops(spark, orders, "retail_orders", lambda src, c, t: jobs.retail_yearly_sales(
        spark, src, c, t, files_per_batch=1, pattern="*.parquet"))
    want = retail.yearly_sales(orders).collect()
    assert_same_rows(got, want)
    assert_same_rows(replay, want)


def test_market_stream_counts_late_rows(spark):
    base = data_dir("sf0.01")
    orders = read_table(spark, base, "market_orders")
    got, _ = _run_in_two_stops(spark, orders, "market_orders", lambda src, c, t: jobs.market_monthly_orders(
        spark, src, c, t, files_per_batch=1, pattern="*.parquet"))
    assert_same_rows(got, market.monthly_orders(orders).collect())


def test_subscriber_stream_keeps_latest_period(spark):
    base = data_dir("sf0.01")
    raw = read_table(spark, base, "subscribers_raw")
    got, _ = _run_in_two_stops(spark, raw, "subscribers_raw", lambda src, c, t: jobs.subscriber_latest(
        spark, src, c, t, files_per_batch=1, pattern="*.parquet"))
    assert_same_rows(got, subscribers.latest_snapshot(raw).collect())


def test_case_stream_replaces_regions_on_newer_fetch(spark):
    base = data_dir("odd")
    feed = read_table(spark, base, "case_feed")
    work = tempfile.mkdtemp(prefix="stream-")
    quarantine = os.path.join(work, "quarantine")
    got, _ = _run_in_two_stops(spark, feed, "case_feed", lambda src, c, t: jobs.case_daily_upsert(
        spark, src, c, t, quarantine, files_per_batch=1, pattern="*.parquet"))
    assert_same_rows(got, cases.daily(feed).collect())
    assert spark.read.parquet(quarantine).count() == cases.quarantine(feed).count()


def test_replayed_and_replacing_batches(spark):
    from warung.streaming.sink import append_to, latest_by_group, latest_by_key

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = os.path.join(tempfile.mkdtemp(prefix="sink-"), "table")
    assert latest_by_key(spark, table, ["k"], schema).count() == 0
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    append_to(table)(batch(("a", 1), ("a", 2), ("b", 2), (None, 3)), 0)
    # Batch 1 is written twice, as after a restart that replays it.
    append_to(table)(batch(("a", 10), (None, 4), (None, 5)), 1)
    append_to(table)(batch(("a", 10), (None, 4), (None, 5)), 1)
    by_key = {r.k: r.v for r in latest_by_key(spark, table, ["k"], schema).collect()}
    assert by_key["a"] == 10 and by_key["b"] == 2 and by_key[None] in (4, 5)
    rows = sorted((str(r.k), r.v) for r in latest_by_group(spark, table, "k", schema).collect())
    assert rows == [("None", 4), ("None", 5), ("a", 10), ("b", 2)]
