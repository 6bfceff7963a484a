"""Customer-activity reports: acquisition, cohorts, amounts, bands and recency churn.

Customers are counted as rows with a non-null ``Customer_ID`` (an export row is
one customer summary), not as distinct ids.  Transaction times are epoch
milliseconds read as UTC wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.functions.bands import amount_band, count_band
from warung.functions.dates import from_epoch_millis
from warung.sources.tables import read_table

CUTOFF = "2018-08-01 00:00:00.000"


def _cutoff_millis(cutoff: str) -> int:
    moment = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def churn_flag(cutoff: str = CUTOFF) -> F.Column:
    """True when the last transaction is at or before the cutoff; NULL without one."""
    return F.col("Last_Transaction") <= F.lit(_cutoff_millis(cutoff))


def first_year() -> F.Column:
    return F.year(from_epoch_millis("First_Transaction"))


def churn_labels(activity: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Readable transaction times, the recency churn flag and the two years."""
    first, last = from_epoch_millis("First_Transaction"), from_epoch_millis("Last_Transaction")
    return activity.select(
        "Customer_ID", "Product", first.alias("First_Transaction"), last.alias("Last_Transaction"),
        "Average_Transaction_Amount", "Count_Transaction", churn_flag(cutoff).alias("is_churn"),
        F.year(first).alias("Year_First_Transaction"), F.year(last).alias("Year_Last_Transaction"))


def acquisition(activity: DataFrame) -> DataFrame:
    return (activity.groupBy(first_year().alias("Year_First_Transaction"))
            .agg(F.count("Customer_ID").alias("Customer_ID")))


def cohort_transactions(activity: DataFrame) -> DataFrame:
    return (activity.groupBy(first_year().alias("Year_First_Transaction"))
            .agg(F.coalesce(F.sum("Count_Transaction"), F.lit(0)).cast("long").alias("Count_Transaction")))


def avg_amount(activity: DataFrame) -> DataFrame:
    return (activity.filter(F.col("Product").isNotNull())
            .groupBy("Product", first_year().alias("Year_First_Transaction"))
            .agg(F.avg("Average_Transaction_Amount").alias("Average_Transaction_Amount")))


def churn_by_product(activity: DataFrame, cutoff: str = CUTOFF, k: int = 5) -> DataFrame:
    """Churned and retained rows, and their share, for the ``k`` largest products.

    Counting is one aggregate per (product, flag); the top ``k`` products are a
    distributed top-k over one row per product, and a spine adds the zero cells.
    """
    rows = (activity.withColumn("is_churn", churn_flag(cutoff))
            .filter(F.col("Product").isNotNull() & F.col("is_churn").isNotNull() & F.col("Customer_ID").isNotNull()))
    counts = rows.groupBy("Product", "is_churn").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("Product").agg(F.sum("n").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("Product").asc()).limit(k)
    spine = top.select("Product", "total", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_churn"))
    return (spine.join(counts, ["Product", "is_churn"], "left")
            .select("Product", "is_churn", F.coalesce("n", F.lit(0)).cast("long").alias("customers"),
                    (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")))


def count_bands(activity: DataFrame) -> DataFrame:
    grp = count_band(F.col("Count_Transaction"))
    return activity.groupBy(grp.alias("Count_Transaction_Group")).agg(F.count("Customer_ID").alias("Customer_ID"))


def amount_bands(activity: DataFrame) -> DataFrame:
    grp = amount_band(F.col("Average_Transaction_Amount"))
    return (activity.groupBy(grp.alias("Average_Transaction_Amount_Group"))
            .agg(F.count("Customer_ID").alias("Customer_ID")))


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_activity")


def run_churn_labels(spark: SparkSession, base: str) -> DataFrame:
    return churn_labels(_activity(spark, base))


def run_acquisition(spark: SparkSession, base: str) -> DataFrame:
    return acquisition(_activity(spark, base))


def run_cohort_transactions(spark: SparkSession, base: str) -> DataFrame:
    return cohort_transactions(_activity(spark, base))


def run_avg_amount(spark: SparkSession, base: str) -> DataFrame:
    return avg_amount(_activity(spark, base))


def run_churn_by_product(spark: SparkSession, base: str) -> DataFrame:
    return churn_by_product(_activity(spark, base))


def run_count_bands(spark: SparkSession, base: str) -> DataFrame:
    return count_bands(_activity(spark, base))


def run_amount_bands(spark: SparkSession, base: str) -> DataFrame:
    return amount_bands(_activity(spark, base))


_FIRST_TS = "make_timestamp(First_Transaction * 1000)"
_LAST_TS = "make_timestamp(Last_Transaction * 1000)"
_FIRST_YEAR = f"CAST(year({_FIRST_TS}) AS INTEGER)"

CHURN_LABELS_SQL = f"""
SELECT Customer_ID, Product, {_FIRST_TS} AS First_Transaction, {_LAST_TS} AS Last_Transaction,
       Average_Transaction_Amount, Count_Transaction,
       Last_Transaction <= 1533081600000 AS is_churn,
       {_FIRST_YEAR} AS Year_First_Transaction, CAST(year({_LAST_TS}) AS INTEGER) AS Year_Last_Transaction
FROM customer_activity
"""

ACQUISITION_SQL = f"""
SELECT {_FIRST_YEAR} AS Year_First_Transaction, CAST(count(Customer_ID) AS BIGINT) AS Customer_ID
FROM customer_activity GROUP BY 1
"""

COHORT_TRANSACTIONS_SQL = f"""
SELECT {_FIRST_YEAR} AS Year_First_Transaction, CAST(coalesce(sum(Count_Transaction), 0) AS BIGINT) AS Count_Transaction
FROM customer_activity GROUP BY 1
"""

AVG_AMOUNT_SQL = f"""
SELECT Product, {_FIRST_YEAR} AS Year_First_Transaction, avg(Average_Transaction_Amount) AS Average_Transaction_Amount
FROM customer_activity WHERE Product IS NOT NULL GROUP BY 1, 2
"""

CHURN_BY_PRODUCT_SQL = """
WITH r AS (
  SELECT Product, Last_Transaction <= 1533081600000 AS is_churn FROM customer_activity
  WHERE Product IS NOT NULL AND Last_Transaction IS NOT NULL AND Customer_ID IS NOT NULL
), t AS (
  SELECT Product, count(*) AS total FROM r GROUP BY Product ORDER BY total DESC, Product COLLATE "C" LIMIT 5
), f AS (SELECT unnest([true, false]) AS is_churn)
SELECT t.Product, f.is_churn,
       CAST((SELECT count(*) FROM r WHERE r.Product = t.Product AND r.is_churn = f.is_churn) AS BIGINT) AS customers,
       (SELECT count(*) FROM r WHERE r.Product = t.Product AND r.is_churn = f.is_churn) / t.total AS share
FROM t CROSS JOIN f
"""

COUNT_BANDS_SQL = """
SELECT CASE WHEN Count_Transaction = 1 THEN '1. 1'
            WHEN Count_Transaction BETWEEN 2 AND 3 THEN '2. 2 - 3'
            WHEN Count_Transaction BETWEEN 4 AND 6 THEN '3. 4 - 6'
            WHEN Count_Transaction BETWEEN 7 AND 10 THEN '4. 7 - 10'
            ELSE '5. > 10' END AS Count_Transaction_Group,
       CAST(count(Customer_ID) AS BIGINT) AS Customer_ID
FROM customer_activity GROUP BY 1
"""

AMOUNT_BANDS_SQL = """
SELECT CASE WHEN a >= 100000 AND a <= 200000 THEN '1. 100.000 - 250.000'
            WHEN a > 250000 AND a <= 500000 THEN '2. >250.000 - 500.000'
            WHEN a > 500000 AND a <= 750000 THEN '3. >500.000 - 750.000'
            WHEN a > 750000 AND a <= 1000000 THEN '4. >750.000 - 1.000.000'
            WHEN a > 1000000 AND a <= 2500000 THEN '5. >1.000.000 - 2.500.000'
            WHEN a > 2500000 AND a <= 5000000 THEN '6. >2.500.000 - 5.000.000'
            WHEN a > 5000000 AND a <= 10000000 THEN '7. >5.000.000 - 10.000.000'
            ELSE '8. >10.000.000' END AS Average_Transaction_Amount_Group,
       CAST(count(Customer_ID) AS BIGINT) AS Customer_ID
FROM (SELECT Average_Transaction_Amount AS a, Customer_ID FROM customer_activity) GROUP BY 1
"""


def recency_features(activity: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Label and integer features of the recency model; rows missing any are dropped."""
    df = activity.select(
        "no",
        churn_flag(cutoff).cast("double").alias("label"),
        F.col("Average_Transaction_Amount").cast("long").alias("Average_Transaction_Amount"),
        F.col("Count_Transaction").cast("long").alias("Count_Transaction"),
        (F.year(from_epoch_millis("Last_Transaction")) - first_year()).alias("Year_Diff"))
    return df.na.drop(subset=["label", "Average_Transaction_Amount", "Count_Transaction", "Year_Diff"])


def recency_training(activity: DataFrame, model_path: str, seed: int = 0, test_size: float = 0.25) -> DataFrame:
    """Fit an L2 logistic model on the training split, save it, and report both splits."""
    from warung.functions.hashing import split_label
    from warung.models import estimators, features
    from warung.models.metrics import confusion, micro_scores

    df = recency_features(activity).withColumn("split", split_label(seed, F.col("no"), test_size))
    train = df.filter(F.col("split") == "train")
    cols = ["Average_Transaction_Amount", "Count_Transaction", "Year_Diff"]
    model = features.encoding_pipeline(cols, [], estimators.logistic(train.count())).fit(train)
    model.write().save(model_path)
    cm = confusion(model.transform(df), by=["split"])
    return cm.join(micro_scores(cm, ["split"]), "split")


def run_recency_training(spark: SparkSession, base: str) -> DataFrame:
    from warung.session import run_dir
    return recency_training(_activity(spark, base), run_dir(spark, "recency_churn_model"))


def recency_segments(activity: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Customer rows per (first-transaction year, last-transaction year) cell, with the churned share.

    The cohort view behind the recency label: early cohorts whose last activity
    stops before the cutoff year show up as churned cells.
    """
    labelled = churn_labels(activity, cutoff).filter(F.col("Customer_ID").isNotNull())
    return (labelled.groupBy("Year_First_Transaction", "Year_Last_Transaction")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("is_churn")).alias("churned"))
            .withColumn("churn_share", F.col("churned") / F.col("customers")))


def run_recency_segments(spark: SparkSession, base: str) -> DataFrame:
    return recency_segments(_activity(spark, base))


RECENCY_SEGMENTS_SQL = f"""
SELECT {_FIRST_YEAR} AS Year_First_Transaction, CAST(year({_LAST_TS}) AS INTEGER) AS Year_Last_Transaction,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE Last_Transaction <= 1533081600000) AS BIGINT) AS churned,
       count(*) FILTER (WHERE Last_Transaction <= 1533081600000) / count(*) AS churn_share
FROM customer_activity WHERE Customer_ID IS NOT NULL
GROUP BY 1, 2
"""


def churn_pivot(activity: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Retained and churned rows side by side for every product."""
    rows = churn_labels(activity, cutoff).filter(F.col("Product").isNotNull() & F.col("is_churn").isNotNull())
    return rows.groupBy("Product").agg(F.count_if(~F.col("is_churn")).alias("retained"),
                                       F.count_if(F.col("is_churn")).alias("churned"))


def group_means(activity: DataFrame) -> DataFrame:
    """Mean of every other numeric column per product and first-transaction year."""
    means = ["Customer_ID", "Average_Transaction_Amount", "Count_Transaction", "Year_Last_Transaction"]
    return (churn_labels(activity).filter(F.col("Product").isNotNull())
            .groupBy("Product", "Year_First_Transaction").agg(*(F.avg(c).alias(c) for c in means)))


def run_churn_pivot(spark: SparkSession, base: str) -> DataFrame:
    return churn_pivot(_activity(spark, base))


def run_group_means(spark: SparkSession, base: str) -> DataFrame:
    return group_means(_activity(spark, base))


CHURN_PIVOT_SQL = """
SELECT Product, CAST(count(*) FILTER (WHERE Last_Transaction > 1533081600000) AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE Last_Transaction <= 1533081600000) AS BIGINT) AS churned
FROM customer_activity WHERE Product IS NOT NULL AND Last_Transaction IS NOT NULL GROUP BY Product
"""

GROUP_MEANS_SQL = f"""
SELECT Product, {_FIRST_YEAR} AS Year_First_Transaction, avg(Customer_ID), avg(Average_Transaction_Amount),
       avg(Count_Transaction), avg(year({_LAST_TS}))
FROM customer_activity WHERE Product IS NOT NULL GROUP BY 1, 2
"""
