"""The streaming jobs: yearly retail sales, monthly marketplace orders, latest
subscriber snapshot and the daily case table.

Every job takes the input folder (which grows by new Parquet files; ``pattern``
picks the file names to read), a checkpoint folder and an output table folder.  Run it with
``availableNow`` to process everything that has landed and stop; run it again
with the same folders to continue exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.functions.dates import year_month
from warung.plans import cases as case_plans
from warung.plans.retail import FINISHED
from warung.sources.case_feed import with_region_doc
from warung.sources.schemas import CASE_FEED, MARKET_ORDERS, RETAIL_ORDERS, SUBSCRIBERS_RAW
from warung.streaming.sink import append_to, latest_by_group, latest_by_key, run_to_end

YEARLY_SALES = T.StructType([T.StructField("years", T.IntegerType()), T.StructField("sales", T.DecimalType(28, 2)),
                             T.StructField("number_of_order", T.LongType())])
MONTHLY_ORDERS = T.StructType([T.StructField("tahun_bulan", T.IntegerType()),
                               T.StructField("jumlah_transaksi", T.LongType()),
                               T.StructField("total_nilai_transaksi", T.DecimalType(28, 2))])
DAILY_CASES = T.StructType([T.StructField("region", T.StringType()), T.StructField("tanggal", T.DateType()),
                            T.StructField("kasus_baru", T.LongType()), T.StructField("meninggal", T.LongType()),
                            T.StructField("sembuh", T.LongType())])


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None,
            pattern: str | None = None) -> DataFrame:
    """File stream over the folder ``source``; ``pattern`` selects file names within it."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, writer, checkpoint: str, mode: str = "update"):
    return (df.writeStream.outputMode(mode).foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def retail_yearly_sales(spark: SparkSession, source: str, checkpoint: str, table: str,
                        files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Yearly finished sales kept current; every arriving line counts once."""
    lines = _stream(spark, source, RETAIL_ORDERS, files_per_batch, pattern)
    agg = (lines.filter(F.col("order_status") == FINISHED)
           .groupBy(F.year("order_date").alias("years"))
           .agg(F.sum("sales").alias("sales"), F.count("order_id").alias("number_of_order")))
    run_to_end(_start(agg, append_to(table), checkpoint))
    return latest_by_key(spark, table, ["years"], YEARLY_SALES)


def market_monthly_orders(spark: SparkSession, source: str, checkpoint: str, table: str,
                          start: str = "2020-01-01 00:00:00", files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Monthly order count and value; late rows for any past month still count (no watermark)."""
    orders = _stream(spark, source, MARKET_ORDERS, files_per_batch, pattern)
    agg = (orders.filter(F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))
           .groupBy(year_month("created_at").alias("tahun_bulan"))
           .agg(F.count(F.lit(1)).alias("jumlah_transaksi"), F.sum("total").alias("total_nilai_transaksi")))
    run_to_end(_start(agg, append_to(table), checkpoint))
    return latest_by_key(spark, table, ["tahun_bulan"], MONTHLY_ORDERS).orderBy("tahun_bulan")


def subscriber_latest(spark: SparkSession, source: str, checkpoint: str, table: str,
                      files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Latest-period row per subscriber id; an older period arriving late changes nothing."""
    rows = _stream(spark, source, SUBSCRIBERS_RAW, files_per_batch, pattern)
    others = [c for c in rows.columns if c != "customerID"]
    agg = (rows.groupBy("customerID")
           .agg(F.max_by(F.struct(*others), F.col("UpdatedAt")).alias("r"))
           .select("customerID", "r.*"))
    run_to_end(_start(agg, append_to(table), checkpoint))
    return latest_by_key(spark, table, ["customerID"], SUBSCRIBERS_RAW)


def case_daily_upsert(spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str,
                      files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Daily case rows per region, replaced whenever a newer valid fetch of the region lands.

    The state store keeps one document per region (the latest by fetched_at,
    then doc_id); each batch rewrites the days of the regions it changed, and
    unusable documents are written to the quarantine folder of that batch.
    """
    feed = _stream(spark, source, CASE_FEED, files_per_batch, pattern)
    docs = with_region_doc(feed)
    latest = (docs.filter(F.col("reason").isNull())
              .groupBy("region")
              .agg(F.max_by(F.struct("doc_id", "fetched_at", "body"), F.struct("fetched_at", "doc_id")).alias("b"))
              .select("region", "b.doc_id", "b.fetched_at", "b.body"))

    def write(batch: DataFrame, batch_id: int) -> None:
        chosen = with_region_doc(batch.withColumn("kind", F.lit("region")))
        days = case_plans.daily_from_docs(chosen)
        # A row without a date records that this batch replaced the region, even by no days.
        replaced = chosen.select("region", *(F.lit(None).cast(days.schema[c].dataType).alias(c) for c in days.columns[1:]))
        append_to(table)(days.unionByName(replaced), batch_id)

    bad = docs.filter(F.col("reason").isNotNull()).select("doc_id", "region", "fetched_at", "reason")
    bad_query = (bad.writeStream.outputMode("append").format("parquet").option("path", quarantine)
                 .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    run_to_end(_start(latest, write, f"{checkpoint}/daily"))
    run_to_end(bad_query)
    return latest_by_group(spark, table, "region", DAILY_CASES).filter(F.col("tanggal").isNotNull())
