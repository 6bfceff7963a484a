"""Marketplace reports over ``market_orders``, ``market_users``,
``market_order_details`` and ``market_products``.

Scale notes.  A few accounts buy or sell far more than the rest, and product
popularity is heavily skewed, so every report aggregates facts to one row per
key *before* joining dimension tables: a hot buyer then costs one partial row
per task instead of a skewed join partition.  ``user_id`` and ``product_id`` are
unique, so joining after aggregation gives the same rows as joining first.
Dimension joins are left to the planner: adaptive execution broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise keeps a sort-merge join, with skew splitting on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.functions.dates import days_between, week_ending_sunday, year_month
from warung.sources.tables import read_table


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _in_period(col: str, start: str | None, end: str | None) -> F.Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _ts(start))
    if end is not None:
        cond = cond & (F.col(col) < _ts(end))
    return cond


def _avg_decimal(sum_col: F.Column, count_col: F.Column) -> F.Column:
    """Mean of a decimal(18,2) column from its sum and non-null count, typed as Spark's avg."""
    return F.when(count_col > 0, (sum_col / count_col.cast("decimal(20,0)")).cast("decimal(22,6)"))


def top_orders(orders: DataFrame, buyer: int = 12476, k: int = 10) -> DataFrame:
    """One buyer's ``k`` largest orders; NULL totals rank last, ties by order id."""
    return (orders.filter(F.col("buyer_id") == buyer)
            .orderBy(F.col("total").desc_nulls_last(), F.col("order_id").asc())
            .limit(k)
            .select("seller_id", "buyer_id", F.col("total").alias("nilai_transaksi"),
                    F.col("created_at").alias("tanggal_transaksi")))


def monthly_orders(orders: DataFrame, start: str = "2020-01-01 00:00:00") -> DataFrame:
    """Order rows and summed totals per creation month from ``start``."""
    return (orders.filter(_in_period("created_at", start, None))
            .groupBy(year_month("created_at").alias("tahun_bulan"))
            .agg(F.count(F.lit(1)).alias("jumlah_transaksi"), F.sum("total").alias("total_nilai_transaksi"))
            .orderBy("tahun_bulan"))


def top_avg_buyers(orders: DataFrame, start: str = "2020-01-01", end: str = "2020-02-01",
                   min_orders: int = 2, k: int = 10) -> DataFrame:
    """Buyers with at least ``min_orders`` rows in the period, by highest average total."""
    return (orders.filter(_in_period("created_at", start, end))
            .groupBy("buyer_id")
            .agg(F.count(F.lit(1)).alias("jumlah_transaksi"), F.avg("total").alias("avg_nilai_transaksi"))
            .filter(F.col("jumlah_transaksi") >= min_orders)
            .orderBy(F.col("avg_nilai_transaksi").desc_nulls_last(), F.col("buyer_id").asc())
            .limit(k))


def large_orders(orders: DataFrame, users: DataFrame, start: str = "2019-12-01", end: str = "2020-01-01",
                 floor: int = 20_000_000) -> DataFrame:
    """Orders in the period with ``total >= floor``, named by their buyer."""
    big = orders.filter(_in_period("created_at", start, end) & (F.col("total") >= floor))
    return (big.join(users, big.buyer_id == users.user_id, "inner")
            .select(F.col("nama_user").alias("nama_pembeli"), F.col("total").alias("nilai_transaksi"),
                    F.col("created_at").alias("tanggal_transaksi"))
            .orderBy("nama_pembeli", "tanggal_transaksi", "nilai_transaksi"))


def _order_copies(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order id with how many times it repeats (repeats are exact copies)."""
    return orders.groupBy("order_id", *cols).agg(F.count(F.lit(1)).alias("copies"))


def top_categories(orders: DataFrame, details: DataFrame, products: DataFrame,
                   start: str = "2020-01-01", k: int = 5) -> DataFrame:
    """Delivered orders since ``start``: quantity and (unmultiplied) price per category, top ``k``.

    Orders collapse to (order_id, copies) and lines collapse to one row per
    product before the catalogue join, so the fan-out never materialises.
    """
    picked = _order_copies(orders.filter(_in_period("created_at", start, None) & F.col("delivery_at").isNotNull()))
    per_product = (details.join(picked, ["order_id"])
                   .groupBy("product_id")
                   .agg(F.sum(F.col("quantity") * F.col("copies")).alias("q"),
                        F.sum(F.col("price") * F.col("copies")).alias("p")))
    return (per_product.join(products, "product_id")
            .groupBy("category")
            .agg(F.sum("q").cast("long").alias("total_quantity"), F.sum("p").cast("decimal(28,2)").alias("total_price"))
            .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(k))


def _per_buyer(orders: DataFrame, *extra: F.Column) -> DataFrame:
    return orders.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("jumlah_transaksi"),
        F.sum("total").alias("total_nilai_transaksi"),
        *extra)


def _name_buyers(per_buyer: DataFrame, users: DataFrame) -> DataFrame:
    return per_buyer.join(users.select("user_id", "nama_user"), per_buyer.buyer_id == users.user_id, "inner")


def high_value_buyers(orders: DataFrame, users: DataFrame, more_than: int = 5,
                      floor: int = 2_000_000) -> DataFrame:
    """More than ``more_than`` orders and every total strictly above ``floor``."""
    agg = (_per_buyer(orders, F.min("total").alias("min_nilai_transaksi"))
           .filter((F.col("jumlah_transaksi") > more_than) & (F.col("min_nilai_transaksi") > floor)))
    return (_name_buyers(agg, users)
            .select(F.col("nama_user").alias("nama_pembeli"), "jumlah_transaksi", "total_nilai_transaksi",
                    "min_nilai_transaksi")
            .orderBy(F.col("total_nilai_transaksi").desc_nulls_last(), "nama_pembeli"))


def dropshippers(orders: DataFrame, users: DataFrame, min_orders: int = 10) -> DataFrame:
    """Buyers whose every order goes to a different, non-null postal code."""
    agg = (_per_buyer(orders, F.count_distinct("kodepos").alias("distinct_kodepos"),
                      F.avg("total").alias("avg_nilai_transaksi"))
           .filter((F.col("jumlah_transaksi") >= min_orders)
                   & (F.col("jumlah_transaksi") == F.col("distinct_kodepos"))))
    return (_name_buyers(agg, users)
            .select(F.col("nama_user").alias("nama_pembeli"), "jumlah_transaksi", "distinct_kodepos",
                    "total_nilai_transaksi", "avg_nilai_transaksi")
            .orderBy(F.col("jumlah_transaksi").desc(), "nama_pembeli"))


def resellers(orders: DataFrame, users: DataFrame, details: DataFrame, min_orders: int = 8,
              avg_quantity: float = 10) -> DataFrame:
    """Buyers ordering large quantities to their own postal code.

    Orders carry their line quantity, then collapse to one row per (buyer,
    postal code) before the user join; the join keeps only the user's own code.
    """
    qty = details.groupBy("order_id").agg(F.sum("quantity").alias("total_quantity"))
    per_code = (orders.join(qty, "order_id")
                .groupBy("buyer_id", "kodepos")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.count("total").alias("nt"),
                     F.sum("total_quantity").alias("sq"), F.count("total_quantity").alias("nq")))
    home = per_code.join(users.select("user_id", "nama_user", F.col("kodepos").alias("home")),
                         (per_code.buyer_id == F.col("user_id")) & (per_code.kodepos == F.col("home")), "inner")
    return (home.select(
                F.col("nama_user").alias("nama_pembeli"),
                F.col("n").alias("jumlah_transaksi"),
                F.col("s").cast("decimal(28,2)").alias("total_nilai_transaksi"),
                _avg_decimal(F.col("s"), F.col("nt")).alias("avg_nilai_transaksi"),
                F.when(F.col("nq") > 0, F.col("sq").cast("double") / F.col("nq")).alias("avg_quantity_per_transaksi"))
            .filter((F.col("jumlah_transaksi") >= min_orders) & (F.col("avg_quantity_per_transaksi") > avg_quantity))
            .orderBy(F.col("total_nilai_transaksi").desc_nulls_last(), "nama_pembeli"))


def buyer_sellers(orders: DataFrame, users: DataFrame, min_buys: int = 7) -> DataFrame:
    """Users with at least ``min_buys`` purchases and at least one sale."""
    buys = (orders.groupBy(F.col("buyer_id").alias("uid")).agg(F.count(F.lit(1)).alias("jumlah_transaksi_beli"))
            .filter(F.col("jumlah_transaksi_beli") >= min_buys))
    sells = (orders.filter(F.col("seller_id").isNotNull())
             .groupBy(F.col("seller_id").alias("uid")).agg(F.count(F.lit(1)).alias("jumlah_transaksi_jual")))
    both = buys.join(sells, "uid")
    return (users.join(both, users.user_id == both.uid)
            .select(F.col("nama_user").alias("nama_pengguna"), "jumlah_transaksi_beli", "jumlah_transaksi_jual")
            .orderBy("nama_pengguna", "jumlah_transaksi_beli", "jumlah_transaksi_jual"))


def payment_delay(orders: DataFrame) -> DataFrame:
    """Calendar days from creation to payment, per creation month, over paid orders."""
    paid = orders.filter(F.col("paid_at").isNotNull()).withColumn("lama", days_between("paid_at", "created_at"))
    return (paid.groupBy(year_month("created_at").alias("tahun_bulan"))
            .agg(F.count(F.lit(1)).alias("jumlah_transaksi"), F.avg("lama").alias("avg_lama_dibayar"),
                 F.min("lama").alias("min_lama_dibayar"), F.max("lama").alias("max_lama_dibayar"))
            .orderBy("tahun_bulan"))


def order_lines_enriched(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Every (order row, line row, product row) match, with the line value.

    Adaptive execution broadcasts the catalogue when it is small and splits the join
    partition of an order with very many lines.
    """
    o = orders.select("order_id", "buyer_id", "seller_id", "created_at", "delivery_at")
    return (details.join(o, ["order_id"]).join(products, "product_id")
            .select("order_id", "buyer_id", "seller_id", "created_at", "delivery_at", "product_id", "quantity",
                    "price", "category",
                    (F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("line_value")))


def category_monthly(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, line value and distinct orders per product category and month."""
    picked = _order_copies(orders, year_month("created_at").alias("tahun_bulan"))
    lines = details.join(picked, ["order_id"]).join(products, "product_id")
    return (lines.groupBy("tahun_bulan", "category")
            .agg(F.sum(F.col("quantity") * F.col("copies")).cast("long").alias("total_quantity"),
                 F.sum((F.col("quantity") * F.col("price")).cast("decimal(38,2)") * F.col("copies"))
                 .cast("decimal(38,2)").alias("total_value"),
                 F.count_distinct("order_id").alias("orders")))


def monthly_buyers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and sellers per month."""
    return (orders.groupBy(year_month("created_at").alias("tahun_bulan"))
            .agg(F.approx_count_distinct("buyer_id", rsd).cast("long").alias("buyers"),
                 F.approx_count_distinct("seller_id", rsd).cast("long").alias("sellers")))


def buyer_cohorts(orders: DataFrame) -> DataFrame:
    """Retention of buyers by month of their first order.

    Works on distinct (buyer, month) pairs, at most one row per buyer and month,
    so a very active buyer adds only a handful of rows to the join.
    """
    ym = F.year("created_at") * 12 + F.month("created_at") - 1
    active = orders.select("buyer_id", ym.alias("m")).distinct()
    first = active.groupBy("buyer_id").agg(F.min("m").alias("c"))
    pairs = active.join(first, "buyer_id")
    counts = (pairs.groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    size = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(size, "c")
            .select(((F.floor(F.col("c") / 12) * 100) + F.col("c") % 12 + 1).cast("int").alias("cohort"),
                    F.col("months_since").cast("int"), "buyers", "cohort_size",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """How soon buyers come back: days between consecutive orders, per first-order month.

    A buyer's gaps between consecutive orders (in calendar days) add up to the days
    from their first order to their last, so the mean gap needs only the first date,
    the last date and the order count per buyer.  Those are map-side partial
    aggregates: no per-buyer sort or window, and a buyer holding a large share of
    all orders costs one partial row per task.  Orders are counted once per
    ``order_id`` (the table has exact duplicate rows); rows without a buyer, order
    id or creation time are left out.

    ``avg_interval_days`` weights every gap equally (all gaps of the cohort);
    ``avg_buyer_interval_days`` averages each repeat buyer's own mean gap.
    """
    placed = (orders.filter(F.col("buyer_id").isNotNull() & F.col("order_id").isNotNull()
                            & F.col("created_at").isNotNull())
              .groupBy("buyer_id", "order_id").agg(F.min("created_at").alias("t")))
    per_buyer = (placed.groupBy("buyer_id")
                 .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
                 .select(year_month("first_t").alias("cohort"), "n",
                         F.datediff(F.to_date("last_t"), F.to_date("first_t")).alias("span")))
    gaps = F.col("n") - 1
    repeat = F.col("n") > 1
    return (per_buyer.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(repeat).alias("repeat_buyers"),
                 F.sum(gaps).alias("intervals"),
                 F.sum("span").alias("span_days"),
                 F.avg(F.when(repeat, F.col("span") / gaps)).alias("avg_buyer_interval_days"))
            .select(F.col("cohort").cast("int"), "buyers", "repeat_buyers",
                    (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
                    F.col("intervals").cast("long"),
                    F.when(F.col("intervals") > 0, F.col("span_days") / F.col("intervals"))
                    .alias("avg_interval_days"),
                    "avg_buyer_interval_days"))


def seller_weekly_sales(orders: DataFrame) -> DataFrame:
    """Weekly paid order value per seller, empty weeks filled, with a running total.

    The week spine is generated per seller from its first and last week, so it
    grows with the sellers' active spans, never with a global calendar.
    """
    paid = orders.filter(F.col("seller_id").isNotNull() & F.col("paid_at").isNotNull())
    weekly = (paid.groupBy("seller_id", week_ending_sunday("created_at").alias("week_end"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value")))
    spine = (weekly.groupBy("seller_id").agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
             .select("seller_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")))
    filled = (spine.join(weekly, ["seller_id", "week_end"], "left")
              .select("seller_id", "week_end", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("value", F.lit(0)).cast("decimal(28,2)").alias("value")))
    w = Window.partitionBy("seller_id").orderBy("week_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("running_value", F.sum("value").over(w).cast("decimal(38,2)"))


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def run_top_orders(spark: SparkSession, base: str) -> DataFrame:
    return top_orders(*_t(spark, base, "market_orders"))


def run_monthly_orders(spark: SparkSession, base: str) -> DataFrame:
    return monthly_orders(*_t(spark, base, "market_orders"))


def run_top_avg_buyers(spark: SparkSession, base: str) -> DataFrame:
    return top_avg_buyers(*_t(spark, base, "market_orders"))


def run_large_orders(spark: SparkSession, base: str) -> DataFrame:
    return large_orders(*_t(spark, base, "market_orders", "market_users"))


def run_top_categories(spark: SparkSession, base: str) -> DataFrame:
    return top_categories(*_t(spark, base, "market_orders", "market_order_details", "market_products"))


def run_high_value_buyers(spark: SparkSession, base: str) -> DataFrame:
    return high_value_buyers(*_t(spark, base, "market_orders", "market_users"))


def run_dropshippers(spark: SparkSession, base: str) -> DataFrame:
    return dropshippers(*_t(spark, base, "market_orders", "market_users"))


def run_resellers(spark: SparkSession, base: str) -> DataFrame:
    return resellers(*_t(spark, base, "market_orders", "market_users", "market_order_details"))


def run_buyer_sellers(spark: SparkSession, base: str) -> DataFrame:
    return buyer_sellers(*_t(spark, base, "market_orders", "market_users"))


def run_payment_delay(spark: SparkSession, base: str) -> DataFrame:
    return payment_delay(*_t(spark, base, "market_orders"))


def run_order_lines_enriched(spark: SparkSession, base: str) -> DataFrame:
    return order_lines_enriched(*_t(spark, base, "market_orders", "market_order_details", "market_products"))


def run_category_monthly(spark: SparkSession, base: str) -> DataFrame:
    return category_monthly(*_t(spark, base, "market_orders", "market_order_details", "market_products"))


def run_monthly_buyers_approx(spark: SparkSession, base: str) -> DataFrame:
    return monthly_buyers_approx(*_t(spark, base, "market_orders"))


def run_buyer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return buyer_cohorts(*_t(spark, base, "market_orders"))


def run_seller_weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return seller_weekly_sales(*_t(spark, base, "market_orders"))


_YM = "CAST(year(created_at) * 100 + month(created_at) AS INTEGER)"

TOP_ORDERS_SQL = """
SELECT seller_id, buyer_id, total AS nilai_transaksi, created_at AS tanggal_transaksi
FROM market_orders WHERE buyer_id = 12476
ORDER BY total DESC NULLS LAST, order_id LIMIT 10
"""

MONTHLY_ORDERS_SQL = f"""
SELECT {_YM} AS tahun_bulan, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       CAST(sum(total) AS DECIMAL(28,2)) AS total_nilai_transaksi
FROM market_orders WHERE created_at >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

TOP_AVG_BUYERS_SQL = """
SELECT buyer_id, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       CAST(avg(total) AS DECIMAL(22,6)) AS avg_nilai_transaksi
FROM market_orders
WHERE created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2020-02-01'
GROUP BY buyer_id HAVING count(*) >= 2
ORDER BY avg(total) DESC NULLS LAST, buyer_id LIMIT 10
"""

LARGE_ORDERS_SQL = """
SELECT u.nama_user AS nama_pembeli, o.total AS nilai_transaksi, o.created_at AS tanggal_transaksi
FROM market_orders o JOIN market_users u ON o.buyer_id = u.user_id
WHERE o.created_at >= TIMESTAMP '2019-12-01' AND o.created_at < TIMESTAMP '2020-01-01' AND o.total >= 20000000
ORDER BY nama_pembeli, tanggal_transaksi, nilai_transaksi
"""

TOP_CATEGORIES_SQL = """
SELECT p.category, CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(d.price) AS DECIMAL(28,2)) AS total_price
FROM market_orders o
JOIN market_order_details d ON o.order_id = d.order_id
JOIN market_products p ON d.product_id = p.product_id
WHERE o.created_at >= TIMESTAMP '2020-01-01' AND o.delivery_at IS NOT NULL
GROUP BY p.category
ORDER BY total_quantity DESC NULLS LAST, p.category NULLS LAST LIMIT 5
"""

HIGH_VALUE_BUYERS_SQL = """
SELECT u.nama_user AS nama_pembeli, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       CAST(sum(o.total) AS DECIMAL(28,2)) AS total_nilai_transaksi, min(o.total) AS min_nilai_transaksi
FROM market_orders o JOIN market_users u ON o.buyer_id = u.user_id
GROUP BY u.user_id, u.nama_user
HAVING count(*) > 5 AND min(o.total) > 2000000
ORDER BY total_nilai_transaksi DESC NULLS LAST, nama_pembeli
"""

DROPSHIPPERS_SQL = """
SELECT u.nama_user AS nama_pembeli, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       CAST(count(DISTINCT o.kodepos) AS BIGINT) AS distinct_kodepos,
       CAST(sum(o.total) AS DECIMAL(28,2)) AS total_nilai_transaksi,
       CAST(avg(o.total) AS DECIMAL(22,6)) AS avg_nilai_transaksi
FROM market_orders o JOIN market_users u ON o.buyer_id = u.user_id
GROUP BY u.user_id, u.nama_user
HAVING count(*) >= 10 AND count(*) = count(DISTINCT o.kodepos)
ORDER BY jumlah_transaksi DESC, nama_pembeli
"""

RESELLERS_SQL = """
WITH q AS (SELECT order_id, sum(quantity) AS total_quantity FROM market_order_details GROUP BY order_id)
SELECT u.nama_user AS nama_pembeli, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       CAST(sum(o.total) AS DECIMAL(28,2)) AS total_nilai_transaksi,
       CAST(avg(o.total) AS DECIMAL(22,6)) AS avg_nilai_transaksi,
       CAST(avg(q.total_quantity) AS DOUBLE) AS avg_quantity_per_transaksi
FROM market_orders o JOIN q ON o.order_id = q.order_id
JOIN market_users u ON o.buyer_id = u.user_id AND o.kodepos = u.kodepos
GROUP BY u.user_id, u.nama_user
HAVING count(*) >= 8 AND avg(q.total_quantity) > 10
ORDER BY total_nilai_transaksi DESC NULLS LAST, nama_pembeli
"""

BUYER_SELLERS_SQL = """
WITH b AS (SELECT buyer_id AS uid, count(*) AS n FROM market_orders GROUP BY 1),
     s AS (SELECT seller_id AS uid, count(*) AS n FROM market_orders WHERE seller_id IS NOT NULL GROUP BY 1)
SELECT u.nama_user AS nama_pengguna, CAST(b.n AS BIGINT) AS jumlah_transaksi_beli,
       CAST(s.n AS BIGINT) AS jumlah_transaksi_jual
FROM market_users u JOIN b ON u.user_id = b.uid JOIN s ON u.user_id = s.uid
WHERE b.n >= 7
ORDER BY nama_pengguna, jumlah_transaksi_beli, jumlah_transaksi_jual
"""

PAYMENT_DELAY_SQL = f"""
SELECT {_YM} AS tahun_bulan, CAST(count(*) AS BIGINT) AS jumlah_transaksi,
       avg(date_diff('day', CAST(created_at AS DATE), CAST(paid_at AS DATE))) AS avg_lama_dibayar,
       CAST(min(date_diff('day', CAST(created_at AS DATE), CAST(paid_at AS DATE))) AS INTEGER) AS min_lama_dibayar,
       CAST(max(date_diff('day', CAST(created_at AS DATE), CAST(paid_at AS DATE))) AS INTEGER) AS max_lama_dibayar
FROM market_orders WHERE paid_at IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT o.order_id, o.buyer_id, o.seller_id, o.created_at, o.delivery_at, d.product_id, d.quantity, d.price,
       p.category, CAST(d.quantity * d.price AS DECIMAL(38,2)) AS line_value
FROM market_order_details d
JOIN market_orders o ON d.order_id = o.order_id
JOIN market_products p ON d.product_id = p.product_id
"""

CATEGORY_MONTHLY_SQL = """
SELECT CAST(year(o.created_at) * 100 + month(o.created_at) AS INTEGER) AS tahun_bulan, p.category,
       CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(d.quantity * d.price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_value,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM market_order_details d
JOIN market_orders o ON d.order_id = o.order_id
JOIN market_products p ON d.product_id = p.product_id
GROUP BY 1, 2
"""

BUYER_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT buyer_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM market_orders
), first AS (SELECT buyer_id, min(m) AS c FROM active GROUP BY buyer_id),
size AS (SELECT c, count(*) AS cohort_size FROM first GROUP BY c),
counts AS (
  SELECT f.c, a.m - f.c AS months_since, count(*) AS buyers
  FROM active a JOIN first f ON a.buyer_id = f.buyer_id GROUP BY 1, 2
)
SELECT CAST((counts.c // 12) * 100 + counts.c % 12 + 1 AS INTEGER) AS cohort,
       CAST(months_since AS INTEGER) AS months_since, CAST(buyers AS BIGINT) AS buyers,
       CAST(cohort_size AS BIGINT) AS cohort_size, buyers / cohort_size AS retention
FROM counts JOIN size ON counts.c = size.c
"""

SELLER_WEEKLY_SALES_SQL = """
WITH paid AS (
  SELECT seller_id, CAST(created_at AS DATE) + CAST((7 - isodow(CAST(created_at AS DATE))) % 7 AS INTEGER) AS week_end,
         total
  FROM market_orders WHERE seller_id IS NOT NULL AND paid_at IS NOT NULL
), weekly AS (
  SELECT seller_id, week_end, count(*) AS orders, sum(total) AS value FROM paid GROUP BY 1, 2
), spine AS (
  SELECT seller_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM weekly GROUP BY seller_id
), filled AS (
  SELECT s.seller_id, s.week_end, CAST(coalesce(w.orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(w.value, 0) AS DECIMAL(28,2)) AS value
  FROM spine s LEFT JOIN weekly w ON s.seller_id = w.seller_id AND s.week_end = w.week_end
)
SELECT seller_id, week_end, orders, value,
       CAST(sum(value) OVER (PARTITION BY seller_id ORDER BY week_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_value
FROM filled
"""


def seller_monthly_ranking(orders: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` sellers per creation month by paid order value, with their share of the month.

    Seller totals are one partial-aggregated shuffle; the ranking filter becomes a
    per-partition limit before the shuffle on month, so a busy month or seller
    moves only ``k`` rows per task.
    """
    paid = orders.filter(F.col("seller_id").isNotNull() & F.col("paid_at").isNotNull())
    per_seller = (paid.groupBy(year_month("created_at").alias("tahun_bulan"), "seller_id")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("value")))
    month_total = per_seller.groupBy("tahun_bulan").agg(F.sum("value").alias("month_value"))
    w = Window.partitionBy("tahun_bulan").orderBy(F.col("value").desc(), F.col("seller_id").asc())
    top = per_seller.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (top.join(month_total, "tahun_bulan")
            .select("tahun_bulan", F.col("rank").cast("int"), "seller_id", "orders", "value",
                    F.when(F.col("month_value") != 0, (F.col("value") / F.col("month_value")).cast("double"))
                    .alias("share")))


def run_repeat_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    return repeat_purchase_interval(*_t(spark, base, "market_orders"))


def run_seller_monthly_ranking(spark: SparkSession, base: str) -> DataFrame:
    return seller_monthly_ranking(*_t(spark, base, "market_orders"))


SELLER_MONTHLY_RANKING_SQL = f"""
WITH per_seller AS (
  SELECT {_YM} AS tahun_bulan, seller_id, CAST(count(*) AS BIGINT) AS orders,
         CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS value
  FROM market_orders WHERE seller_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tahun_bulan ORDER BY value DESC, seller_id) AS INTEGER) AS rank,
         sum(value) OVER (PARTITION BY tahun_bulan) AS month_value
  FROM per_seller
)
SELECT tahun_bulan, rank, seller_id, orders, value,
       CASE WHEN month_value <> 0 THEN CAST(value AS DOUBLE) / CAST(month_value AS DOUBLE) END AS share
FROM ranked WHERE rank <= 10
"""

# Brute force: every consecutive gap of every buyer, from a window over each buyer's orders.
REPEAT_PURCHASE_INTERVAL_SQL = """
WITH placed AS (
  SELECT buyer_id, order_id, min(created_at) AS t FROM market_orders
  WHERE buyer_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY 1, 2
), gaps AS (
  SELECT buyer_id, t,
         CAST(t AS DATE) - CAST(lag(t) OVER (PARTITION BY buyer_id ORDER BY t, order_id) AS DATE) AS gap
  FROM placed
), per_buyer AS (
  SELECT buyer_id, min(t) AS first_t, count(*) AS n, sum(gap) AS gap_total, avg(gap) AS mean_gap
  FROM gaps GROUP BY 1
)
SELECT CAST(year(first_t) * 100 + month(first_t) AS INTEGER) AS cohort,
       count(*) AS buyers,
       count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       (count(*) FILTER (WHERE n > 1)) / count(*) AS repeat_share,
       CAST(sum(n - 1) AS BIGINT) AS intervals,
       CASE WHEN sum(n - 1) > 0 THEN sum(gap_total) / sum(n - 1) END AS avg_interval_days,
       avg(mean_gap) AS avg_buyer_interval_days
FROM per_buyer GROUP BY 1
"""


def delivery_lead_time(orders: DataFrame) -> DataFrame:
    """Calendar days from payment to delivery per creation month; undelivered paid orders are counted apart."""
    paid = orders.filter(F.col("paid_at").isNotNull()).withColumn("lama", days_between("delivery_at", "paid_at"))
    return (paid.groupBy(year_month("created_at").alias("tahun_bulan"))
            .agg(F.count("delivery_at").alias("jumlah_terkirim"),
                 F.count_if(F.col("delivery_at").isNull()).alias("jumlah_belum_terkirim"),
                 F.avg("lama").alias("avg_lama_dikirim"), F.min("lama").alias("min_lama_dikirim"),
                 F.max("lama").alias("max_lama_dikirim"))
            .orderBy("tahun_bulan"))


def order_reconciliation(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose total disagrees with their lines, with the first problem that applies.

    Both tables shrink to one row per order before they meet, so an order with very
    many lines costs one partial row per task.
    """
    value = (F.col("quantity") * F.col("price")).cast("decimal(38,2)")
    lines = details.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.count(value).alias("valued"),
                                            F.sum(value).cast("decimal(38,2)").alias("lines_value"))
    totals = orders.groupBy("order_id").agg(F.max("total").alias("total"), F.lit(True).alias("ordered"))
    problem = (F.when(F.col("ordered").isNull(), "no_order").when(F.col("lines").isNull(), "no_lines")
               .when(F.col("total").isNull() | (F.col("valued") < F.col("lines")), "incomplete")
               .when(F.col("total") != F.col("lines_value"), "differs"))
    return (totals.join(lines, "order_id", "full").withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("order_id", "problem", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "total", "lines_value",
                    (F.col("total") - F.col("lines_value")).cast("decimal(38,2)").alias("difference")))


def run_delivery_lead_time(spark: SparkSession, base: str) -> DataFrame:
    return delivery_lead_time(read_table(spark, base, "market_orders"))


def run_order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return order_reconciliation(read_table(spark, base, "market_orders"), read_table(spark, base, "market_order_details"))


DELIVERY_LEAD_TIME_SQL = """
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS tahun_bulan,
       CAST(count(delivery_at) AS BIGINT), CAST(count(*) - count(delivery_at) AS BIGINT),
       avg(d), CAST(min(d) AS INTEGER), CAST(max(d) AS INTEGER)
FROM (SELECT *, date_diff('day', CAST(paid_at AS DATE), CAST(delivery_at AS DATE)) AS d FROM market_orders WHERE paid_at IS NOT NULL)
GROUP BY 1 ORDER BY 1
"""

ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, total FROM market_orders),
l AS (SELECT order_id, count(*) AS n, count(quantity * price) AS valued, sum(quantity * price) AS v
      FROM market_order_details GROUP BY order_id),
j AS (SELECT coalesce(o.order_id, l.order_id) AS order_id,
             CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN l.order_id IS NULL THEN 'no_lines'
                  WHEN total IS NULL OR valued < n THEN 'incomplete' WHEN total <> v THEN 'differs' END AS problem,
             CAST(coalesce(n, 0) AS BIGINT) AS lines, total, v, total - v AS difference
      FROM o FULL JOIN l ON o.order_id = l.order_id)
SELECT * FROM j WHERE problem IS NOT NULL
"""
