"""What buyers put together: products in the same order, and buyers by how they shop.

Orders differ widely in size, and so do accounts.  Pairs of products are made inside
blocks of an order, never from a whole order at once, and scores come from counts of
distinct values instead of a window over all buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.operators.ranks import count_better
from warung.session import ensure_checkpoint_dir, run_dir
from warung.sources.files import write_table
from warung.sources.tables import read_table

#: Products of one order that are paired in one place.
BLOCK = 200


def shared_orders(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_id``, ``companion_id`` (the larger id) and the number of orders that contain both.

    An order with more than ``block`` products is dealt over blocks, and each pair of
    blocks forms a group of its own, so the pairs of a very large order are made by many
    tasks.  Pairs are summed within each task before they are shuffled.
    """
    items = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    large = (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
             .select("order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = items.join(large, "order_id", "left").select(
        "order_id", "product_id", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    meets = dealt.select("order_id", "own", "product_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = meets.groupBy("order_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.array_sort(F.collect_list("product_id")).alias("all"),
        F.array_sort(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("product_id")))).alias("first"))
    # Within one block, pair each product with the larger ones; between two, with all of the other block.
    pairs = (groups.select("a", "b", "all", "first", F.explode("first").alias("x"))
             .select("x", F.explode(F.when(F.col("a") == F.col("b"), F.filter("all", lambda p: p > F.col("x")))
                                    .otherwise(F.array_except("all", "first"))).alias("y")))
    return (pairs.groupBy(F.least("x", "y").alias("product_id"), F.greatest("x", "y").alias("companion_id"))
            .agg(F.count(F.lit(1)).alias("shared_orders")))


def bought_together(lines: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` products most often in an order with each product, ties to the smaller id."""
    pairs = shared_orders(lines, block)
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "companion_id", "shared_orders"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "shared_orders")))
        .alias("p")).select("p.*")
    best = Window.partitionBy("product_id").orderBy(F.col("shared_orders").desc(), "companion_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    orders = (lines.where("order_id is not null").select("order_id", "product_id").distinct()
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    return ranked.join(orders, "product_id").select(
        "product_id", "rank", "companion_id", "shared_orders", (F.col("shared_orders") / F.col("orders")).alias("share"))


def buyer_segments(orders: DataFrame) -> DataFrame:
    """Every buyer with scores from 1 to 5 for how recently, how often and for how much they ordered."""
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    buyers = (orders.groupBy("buyer_id")
              .agg(F.max("created_at").alias("latest"), F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value"))
              .checkpoint(eager=True))
    last, n = buyers.agg(F.max(F.to_date("latest")), F.count(F.lit(1))).first()
    buyers = buyers.select("buyer_id", F.datediff(F.lit(last), F.to_date("latest")).alias("recency_days"), "orders",
                           F.coalesce("value", F.lit(0)).cast("decimal(28,2)").alias("value"))
    for measure, score, descending in (("recency_days", "recency_score", False), ("orders", "frequency_score", True),
                                       ("value", "value_score", True)):
        buyers = count_better(buyers, measure, descending).withColumn(
            score, F.expr(f"int(5 - 5 * better div {max(n, 1)})")).drop("better")
    return buyers


def segmentation_job(spark: SparkSession, base: str, out: str) -> str:
    """Read the orders and write the segment table."""
    return write_table(buyer_segments(read_table(spark, base, "market_orders")), out)


def run_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return bought_together(read_table(spark, base, "market_order_details"))


def run_buyer_segments(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(segmentation_job(spark, base, run_dir(spark, "market_buyer_segments")))


BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM market_order_details),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS rank FROM pairs),
sizes AS (SELECT product_id, count(*) AS orders FROM items GROUP BY ALL)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, shared_orders, shared_orders / orders AS share
FROM ranked JOIN sizes USING (product_id) WHERE rank <= 5
"""

BUYER_SEGMENTS_SQL = """
WITH buyers AS (
  SELECT buyer_id, date_diff('day', max(created_at)::DATE, (SELECT max(created_at)::DATE FROM market_orders)) AS recency_days,
         count(*) AS orders, coalesce(sum(total), 0)::DECIMAL(28,2) AS value
  FROM market_orders GROUP BY buyer_id)
SELECT buyer_id, CAST(recency_days AS INTEGER) AS recency_days, orders, value,
  CAST(5 - 5 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(5 - 5 * (rank() OVER (ORDER BY orders DESC) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(5 - 5 * (rank() OVER (ORDER BY value DESC) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM buyers
"""
