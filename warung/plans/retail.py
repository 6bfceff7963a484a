"""Retail sales reports over the flat sales-line table ``retail_orders``.

Every report keeps lines whose status is exactly ``Order Finished``; ``years`` is
the calendar year of ``order_date``.  The status filter is a plain equality on a
raw column, so it reaches the Parquet scan as a pushed filter, and every
aggregate is decomposable, so each report needs one shuffle of partial results
(one row per group and task), whatever the skew of customers or years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.functions.numbers import percent_ratio, percent_ratio_sql
from warung.session import run_dir
from warung.sources.files import write_table
from warung.sources.tables import read_table

FINISHED = "Order Finished"


def finished_lines(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == FINISHED)


def _years() -> F.Column:
    return F.year("order_date").alias("years")


def yearly_sales(orders: DataFrame) -> DataFrame:
    """Finished sales and line count per year (lines, not distinct orders)."""
    return (finished_lines(orders).groupBy(_years())
            .agg(F.sum("sales").alias("sales"), F.count("order_id").alias("number_of_order")))


def subcategory_sales(orders: DataFrame, start: str = "2011-01-01", end: str = "2012-12-31") -> DataFrame:
    """Finished sales per year and sub-category for ``start <= order_date <= end``."""
    rows = finished_lines(orders).filter(
        F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (rows.groupBy(_years(), "product_sub_category").agg(F.sum("sales").alias("sales"))
            .orderBy(F.col("years").asc(), F.col("sales").desc_nulls_last(),
                     F.col("product_sub_category").asc_nulls_last()))


def _burn_measures() -> list[F.Column]:
    return [F.sum("sales").alias("sales"), F.sum("discount_value").alias("promotion_value")]


def _with_burn_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("burn_rate_percentage",
                         percent_ratio(F.col("promotion_value"), F.col("sales"), 4, 2))


def burn_rate(orders: DataFrame) -> DataFrame:
    """Yearly finished sales, promotion (summed discounts) and their exact ratio in percent."""
    return _with_burn_rate(finished_lines(orders).groupBy(_years()).agg(*_burn_measures()))


def subcategory_burn_rate(orders: DataFrame, year: int = 2012) -> DataFrame:
    """Burn rate per sub-category and category for one year, largest sales first.

    The year is written as a date range so Parquet statistics can skip row groups.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = finished_lines(orders).filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    grouped = rows.groupBy(_years(), "product_sub_category", "product_category").agg(*_burn_measures())
    return (_with_burn_rate(grouped)
            .orderBy(F.col("sales").desc_nulls_last(), F.col("product_sub_category").asc_nulls_last(),
                     F.col("product_category").asc_nulls_last()))


def yearly_customers(orders: DataFrame) -> DataFrame:
    """Exact distinct customers with finished lines per year (strings compare exactly)."""
    return finished_lines(orders).groupBy(_years()).agg(F.count_distinct("customer").alias("number_of_customer"))


def yearly_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per year: fixed memory per group."""
    return (finished_lines(orders).groupBy(_years())
            .agg(F.approx_count_distinct("customer", rsd).cast("long").alias("number_of_customer")))


def dedup_lines(orders: DataFrame) -> DataFrame:
    """Exact duplicate lines removed (null equals null); one hash-aggregate shuffle."""
    return orders.dropDuplicates()


STATUSES = (FINISHED, "Order Cancelled", "Order Returned")
#: Lines of one customer that one task takes; the lines of a more common one are dealt over several.
LINES_TOGETHER = 5_000
#: Customers whose lines can be dealt over several tasks.  Any other has less than a thousandth of all lines.
COMMON_NAMES = 1_000


def clean_status(status: F.Column) -> F.Column:
    """The usual spelling of a known status; any other stays as it is."""
    bare = F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(*(F.when(bare == s.lower(), s) for s in STATUSES), status)


def one_spelling(df: DataFrame, name: str, spread: list[str], together: int = LINES_TOGETHER) -> DataFrame:
    """``df`` with names that differ only in case written the way most rows do, ties to the smallest.

    Rows are shuffled once, by lower-cased name and part.  These two are kept as ``__name``
    and ``__part``, so that grouping by them and other columns needs no second shuffle.  A name
    with more than ``together`` rows has several parts, and the columns ``spread`` decide
    which of them a row is in.
    """
    counts = df.where(F.lower(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    elected = counts.groupBy(F.lower(name).alias("folded")).agg(
        F.min_by(name, F.struct(-F.col("n"), F.col(name))).alias("usual"), F.count(F.lit(1)).alias("spellings"),
        F.ceil(F.sum("n") / together).alias("parts"))
    common = (elected.where("parts > 1").orderBy(F.desc("parts")).limit(COMMON_NAMES)
              .select(F.col("folded").alias("common"), "parts"))
    part = F.pmod(F.xxhash64(*spread), F.coalesce("parts", F.lit(1)))
    dealt = (df.join(F.broadcast(common), F.lower(name) == F.col("common"), "left")
             .select(*df.columns, part.alias("__part")))
    # At most half as many as there are rows, so a task can hold its share in memory.
    respelt = (elected.where("spellings > 1")
               .select("folded", "usual", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    joined = dealt.join(respelt.hint("shuffle_hash"),
                        (F.lower(name) == F.col("folded")) & (F.col("__part") == F.col("part")), "left")
    return joined.select(*(F.coalesce("usual", name).alias(c) if c == name else c for c in df.columns),
                         F.lower(name).alias("__name"), "__part")


def cleanse_sales(orders: DataFrame) -> DataFrame:
    """Sales lines with one spelling per status and customer, each line once.

    Cleansing the result again changes nothing.  Copies of a line are found where the
    spelling step left them; sorting each task's lines takes less memory than grouping them.
    """
    squeezed = F.regexp_replace(F.regexp_replace("customer", r"(?U)\s+", " "), "^ | $", "")
    lines = orders.withColumns({"order_status": clean_status(F.col("order_status")), "customer": squeezed})
    spelt = one_spelling(lines, "customer", ["order_id", "order_date", "sales"])
    copies = Window.partitionBy(*spelt.columns).orderBy("order_id")
    return spelt.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").select(*orders.columns)


def cleansing_job(spark: SparkSession, base: str, out: str) -> str:
    """Read the sales lines and write the clean table."""
    return write_table(cleanse_sales(_orders(spark, base)), out)


def top_customers_by_year(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest finished sales in each year.

    Sales are summed per (year, customer) with map-side partial aggregation, so a
    customer holding a large share of lines costs one partial row per task.  The
    ranking filter ``rank <= k`` lets Spark insert a partial per-partition limit
    before the shuffle on ``years``, so only ``k`` rows per task and year move.
    """
    per_customer = (finished_lines(orders)
                    .filter(F.col("order_date").isNotNull() & F.col("customer").isNotNull())
                    .groupBy(_years(), "customer").agg(F.sum("sales").alias("sales"))
                    .filter(F.col("sales").isNotNull()))
    w = Window.partitionBy("years").orderBy(F.col("sales").desc(), F.col("customer").asc())
    return (per_customer.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("years", "rank", "customer", "sales"))


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "retail_orders")


def run_sales_cleansing(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(cleansing_job(spark, base, run_dir(spark, "retail_sales_cleansing")))


def run_yearly_sales(spark: SparkSession, base: str) -> DataFrame:
    return yearly_sales(_orders(spark, base))


def run_subcategory_sales(spark: SparkSession, base: str) -> DataFrame:
    return subcategory_sales(_orders(spark, base))


def run_burn_rate(spark: SparkSession, base: str) -> DataFrame:
    return burn_rate(_orders(spark, base))


def run_subcategory_burn_rate(spark: SparkSession, base: str) -> DataFrame:
    return subcategory_burn_rate(_orders(spark, base))


def run_yearly_customers(spark: SparkSession, base: str) -> DataFrame:
    return yearly_customers(_orders(spark, base))


def run_yearly_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    return yearly_customers_approx(_orders(spark, base))


def run_dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    return dedup_lines(_orders(spark, base))


def run_top_customers_by_year(spark: SparkSession, base: str) -> DataFrame:
    return top_customers_by_year(_orders(spark, base))


YEARLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS years,
       CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
       CAST(count(order_id) AS BIGINT) AS number_of_order
FROM retail_orders WHERE order_status = 'Order Finished'
GROUP BY 1
"""

SUBCATEGORY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS years, product_sub_category,
       CAST(sum(sales) AS DECIMAL(28,2)) AS sales
FROM retail_orders
WHERE order_status = 'Order Finished' AND order_date BETWEEN DATE '2011-01-01' AND DATE '2012-12-31'
GROUP BY 1, 2
ORDER BY years, sales DESC NULLS LAST, product_sub_category NULLS LAST
"""

BURN_RATE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS years,
       CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
       CAST(sum(discount_value) AS DECIMAL(28,4)) AS promotion_value,
       {percent_ratio_sql('sum(discount_value)', 'sum(sales)', 4, 2)} AS burn_rate_percentage
FROM retail_orders WHERE order_status = 'Order Finished'
GROUP BY 1
"""

SUBCATEGORY_BURN_RATE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS years, product_sub_category, product_category,
       CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
       CAST(sum(discount_value) AS DECIMAL(28,4)) AS promotion_value,
       {percent_ratio_sql('sum(discount_value)', 'sum(sales)', 4, 2)} AS burn_rate_percentage
FROM retail_orders
WHERE order_status = 'Order Finished' AND order_date >= DATE '2012-01-01' AND order_date < DATE '2013-01-01'
GROUP BY 1, 2, 3
ORDER BY sales DESC NULLS LAST, product_sub_category NULLS LAST, product_category NULLS LAST
"""

YEARLY_CUSTOMERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS years,
       CAST(count(DISTINCT customer) AS BIGINT) AS number_of_customer
FROM retail_orders WHERE order_status = 'Order Finished'
GROUP BY 1
"""

DEDUP_LINES_SQL = """
SELECT DISTINCT order_id, order_status, order_date, customer, sales, discount_value,
       product_sub_category, product_category
FROM retail_orders
"""

TOP_CUSTOMERS_BY_YEAR_SQL = """
WITH per_customer AS (
  SELECT CAST(year(order_date) AS INTEGER) AS years, customer, CAST(sum(sales) AS DECIMAL(28,2)) AS sales
  FROM retail_orders
  WHERE order_status = 'Order Finished' AND order_date IS NOT NULL AND customer IS NOT NULL
  GROUP BY 1, 2
  HAVING sum(sales) IS NOT NULL
), ranked AS (
  SELECT years, CAST(row_number() OVER (PARTITION BY years ORDER BY sales DESC, customer COLLATE "C" ASC) AS INTEGER) AS rank,
         customer, sales
  FROM per_customer
)
SELECT years, rank, customer, sales FROM ranked WHERE rank <= 10
"""

_BLANK = "[\\s\\p{Z}\\x{85}]+"
_BARE = f"lower(regexp_replace(order_status, '^{_BLANK}|{_BLANK}$', '', 'g'))"

SALES_CLEANSING_SQL = f"""
WITH lines AS (
  SELECT * REPLACE (
    CASE {" ".join(f"WHEN {_BARE} = '{s.lower()}' THEN '{s}'" for s in STATUSES)} ELSE order_status END AS order_status,
    regexp_replace(regexp_replace(customer, '{_BLANK}', ' ', 'g'), '^ | $', '', 'g') AS customer)
  FROM retail_orders),
spellings AS (SELECT customer, count(*) AS n FROM lines GROUP BY customer),
usual AS (SELECT lower(customer) AS folded, first(customer ORDER BY n DESC, customer) AS usual FROM spellings GROUP BY 1)
SELECT DISTINCT lines.* REPLACE (usual AS customer) FROM lines LEFT JOIN usual ON lower(customer) = folded
"""
