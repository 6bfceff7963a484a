"""Whole report jobs: run every report of one area and write each as a table.

A job returns a small index of what it wrote (report name, row count, path),
built lazily from the written tables so nothing large passes the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.plans import cases, customers, market, retail
from warung.session import ensure_checkpoint_dir, run_dir
from warung.sources.files import write_table
from warung.sources.tables import read_table


def index_of(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """``report, rows, path`` for tables already written."""
    index = None
    for name, path in written.items():
        entry = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        index = entry if index is None else index.unionByName(entry)
    return index


def write_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], out: str) -> DataFrame:
    """Write each report under ``out/<name>`` and return ``report, rows, path``."""
    return index_of(spark, {name: write_table(build(), f"{out}/{name}") for name, build in reports.items()})


def retail_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    orders = read_table(spark, base, "retail_orders")
    return write_reports(spark, {
        "retail_yearly_sales": lambda: retail.yearly_sales(orders),
        "retail_subcategory_sales": lambda: retail.subcategory_sales(orders),
        "retail_burn_rate": lambda: retail.burn_rate(orders),
        "retail_subcategory_burn_rate": lambda: retail.subcategory_burn_rate(orders),
        "retail_yearly_customers": lambda: retail.yearly_customers(orders),
    }, out)


def market_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    orders, users, details, products = (read_table(spark, base, n) for n in (
        "market_orders", "market_users", "market_order_details", "market_products"))
    return write_reports(spark, {
        "market_top_orders": lambda: market.top_orders(orders),
        "market_monthly_orders": lambda: market.monthly_orders(orders),
        "market_top_avg_buyers": lambda: market.top_avg_buyers(orders),
        "market_large_orders": lambda: market.large_orders(orders, users),
        "market_top_categories": lambda: market.top_categories(orders, details, products),
        "market_high_value_buyers": lambda: market.high_value_buyers(orders, users),
        "market_dropshippers": lambda: market.dropshippers(orders, users),
        "market_resellers": lambda: market.resellers(orders, users, details),
        "market_buyer_sellers": lambda: market.buyer_sellers(orders, users),
        "market_payment_delay": lambda: market.payment_delay(orders),
    }, out)


def case_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Ingest the feed once, then derive every series from the written daily table."""
    paths = cases.ingest_job(spark, base, f"{out}/ingest")
    daily = spark.read.parquet(paths["daily"])
    feed = read_table(spark, base, "case_feed")
    cum_path = write_table(cases.cumulative(daily), f"{out}/cases_cumulative")
    cum = spark.read.parquet(cum_path)
    weekly_path = write_table(cases.weekly_iso(daily), f"{out}/cases_weekly_iso")
    index = write_reports(spark, {
        "cases_national_summary": lambda: cases.national_summary(feed),
        "cases_region_summary": lambda: cases.region_summary(feed),
        "cases_weekly_ordinal": lambda: cases.weekly_ordinal(daily),
        "cases_cumulative_long": lambda: cases.cumulative_long(cum),
        "cases_latest_status": lambda: cases.latest_status(cum),
        "cases_peak_week": lambda: cases.peak_week(spark.read.parquet(weekly_path)),
    }, out)
    return index_of(spark, {
        "case_daily_ingest": paths["daily"], "case_feed_quality": paths["quality"],
        "case_quarantine": paths["quarantine"], "cases_cumulative": cum_path, "cases_weekly_iso": weekly_path,
    }).unionByName(index)


def customer_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    activity = read_table(spark, base, "customer_activity")
    return write_reports(spark, {
        "customer_churn_labels": lambda: customers.churn_labels(activity),
        "customer_acquisition": lambda: customers.acquisition(activity),
        "customer_cohort_transactions": lambda: customers.cohort_transactions(activity),
        "customer_avg_amount": lambda: customers.avg_amount(activity),
        "customer_churn_by_product": lambda: customers.churn_by_product(activity),
        "customer_count_bands": lambda: customers.count_bands(activity),
        "customer_amount_bands": lambda: customers.amount_bands(activity),
        "recency_churn_training": lambda: customers.recency_training(activity, f"{out}/recency_model"),
    }, out)


def run_retail_job(spark: SparkSession, base: str) -> DataFrame:
    return retail_job(spark, base, run_dir(spark, "retail_report_job"))


def run_market_job(spark: SparkSession, base: str) -> DataFrame:
    return market_job(spark, base, run_dir(spark, "market_report_job"))


def run_case_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return case_job(spark, base, run_dir(spark, "case_report_job"))


def run_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_job(spark, base, run_dir(spark, "customer_activity_report_job"))
