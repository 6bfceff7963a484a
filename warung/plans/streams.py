"""Runners that drive each streaming job over a table folder into a fresh run folder.

``base`` holds one ``<table>.parquet`` entry per table; the stream reads the
entries whose names match the table, so files landing later under the same
name pattern are picked up by the next run with the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warung.session import run_dir
from warung.streaming import jobs


def _folders(spark: SparkSession, job: str) -> tuple[str, str, str]:
    out = run_dir(spark, job)
    return f"{out}/checkpoint", f"{out}/table", out


def run_retail_yearly_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    ckpt, table, _ = _folders(spark, "retail_yearly_sales_stream")
    return jobs.retail_yearly_sales(spark, base, ckpt, table, pattern="retail_orders*.parquet")


def run_market_monthly_orders_stream(spark: SparkSession, base: str) -> DataFrame:
    ckpt, table, _ = _folders(spark, "market_monthly_orders_stream")
    return jobs.market_monthly_orders(spark, base, ckpt, table, pattern="market_orders*.parquet")


def run_subscriber_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    ckpt, table, _ = _folders(spark, "subscriber_latest_stream")
    return jobs.subscriber_latest(spark, base, ckpt, table, pattern="subscribers_raw*.parquet")


def run_case_feed_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    ckpt, table, out = _folders(spark, "case_feed_stream_upsert")
    return jobs.case_daily_upsert(spark, base, ckpt, table, f"{out}/quarantine", pattern="case_feed*.parquet")
