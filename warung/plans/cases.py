"""Daily, weekly and cumulative case series from landed feed documents.

``case_feed`` holds one row per fetched document.  For each region only the
latest valid fetch counts (latest ``fetched_at``, then larger ``doc_id``).  The
choice is a ``max_by`` aggregate keyed by region, so partial aggregation keeps
one candidate document per region and task and only those cross the shuffle.
The daily rows then stay hash-partitioned by region, which already satisfies
every later per-region aggregate and window: no further shuffle of daily data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.functions.dates import ordinal_week, utc_date_from_millis
from warung.functions.text import strip_prefix
from warung.operators import reshape
from warung.operators import timeseries as ts
from warung.session import run_dir
from warung.sources.case_feed import document_fields, is_object, national_fields, region_doc, unusable, with_region_doc
from warung.sources.files import scan_case_documents, write_table
from warung.sources.tables import read_table



def quarantine(feed: DataFrame) -> DataFrame:
    """Documents of either kind that cannot be used, with ``doc_id`` and the reason."""
    return feed.withColumn("reason", unusable()).filter(F.col("reason").isNotNull()).select(
        "doc_id", "kind", "region", "fetched_at", "reason")


def latest_region_docs(feed: DataFrame) -> DataFrame:
    """One parsed document per region: its latest valid fetch.

    The winner per region is chosen from small columns only (id, region, fetch
    time); bodies are parsed in full just for the winners, joined back by id.  Documents
    without a region form a region of their own.
    """
    valid = (feed.filter((F.col("kind") == "region") & unusable().isNull())
             .select("doc_id", "region", "fetched_at"))
    winners = valid.groupBy("region").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    chosen = feed.filter(F.col("kind") == "region").join(winners, "doc_id", "left_semi")
    return chosen.select("region", "doc_id", "fetched_at", region_doc().alias("doc"))


def daily_from_docs(docs: DataFrame) -> DataFrame:
    """Tidy daily rows from chosen documents; a day listed twice keeps its first record."""
    records = (docs.select("region", F.posexplode("doc.list_perkembangan").alias("pos", "r"))
               .filter(F.col("r.tanggal").isNotNull())
               .select("region", "pos", utc_date_from_millis("r.tanggal").alias("tanggal"),
                       F.col("r.KASUS").alias("kasus_baru"), F.col("r.MENINGGAL").alias("meninggal"),
                       F.col("r.SEMBUH").alias("sembuh")))
    first = records.groupBy("region", "tanggal").agg(
        F.min_by(F.struct("kasus_baru", "meninggal", "sembuh"), F.col("pos")).alias("v"))
    return first.select("region", "tanggal", "v.kasus_baru", "v.meninggal", "v.sembuh")


def daily(feed: DataFrame) -> DataFrame:
    return daily_from_docs(latest_region_docs(feed))


def region_summary(feed: DataFrame) -> DataFrame:
    """Published total cases and percentages from each region's chosen document."""
    return latest_region_docs(feed).select("region", "doc.kasus_total", "doc.meninggal_persen", "doc.sembuh_persen")


def national_summary(feed: DataFrame) -> DataFrame:
    """Latest national increment and totals, one row per readable national document."""
    return (feed.filter((F.col("kind") == "national") & unusable().isNull())
            .select("doc_id", "fetched_at", *(c.alias(k) for k, c in national_fields().items())))


def key_profile(feed: DataFrame) -> DataFrame:
    """Documents per (kind, top-level key) over bodies that parse as JSON objects."""
    keys = F.array_distinct(F.json_object_keys("body"))
    return (feed.where(is_object()).select("kind", F.explode(keys).alias("key"))
            .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("documents")))


def revisions(feed: DataFrame) -> DataFrame:
    """Daily counts that differ from the region's document before; a missing day counts as null.

    Each day of a region is compared along its documents.  A document is told from the one
    before by its place in the region, so a day that vanishes or comes back is seen too.
    """
    docs = (feed.where("kind = 'region'").where(unusable().isNull())
            .select("doc_id", "region", "fetched_at", region_doc()["list_perkembangan"].alias("days")))
    place = Window.partitionBy("region").orderBy("fetched_at", "doc_id")
    order = docs.select("doc_id", "region", "fetched_at").withColumns({
        "place": F.row_number().over(place), "next_id": F.lead("doc_id").over(place), "next_at": F.lead("fetched_at").over(place)})
    records = (docs.select("doc_id", F.posexplode("days").alias("pos", "r")).where("r.tanggal is not null")
               .groupBy("doc_id", utc_date_from_millis("r.tanggal").alias("tanggal"))
               .agg(F.min_by(F.struct(F.col("r.KASUS").alias("n")), "pos")["n"].alias("n")))
    told = records.join(order, "doc_id")
    # Each count stands once as the later and once as the earlier one of two documents.
    later = told.where("place > 1").select("doc_id", "tanggal", "region", "fetched_at", F.col("n").alias("new"), F.lit(None).cast("long").alias("old"))
    earlier = told.where("next_id is not null").select(
        F.col("next_id").alias("doc_id"), "tanggal", "region", F.col("next_at").alias("fetched_at"), F.lit(None).cast("long").alias("new"), F.col("n").alias("old"))
    both = later.unionByName(earlier).groupBy("doc_id", "tanggal", "region", "fetched_at").agg(
        F.max("old").alias("kasus_lama"), F.max("new").alias("kasus_baru"))
    return both.where(~F.col("kasus_lama").eqNullSafe(F.col("kasus_baru")))


def published_check(feed: DataFrame) -> DataFrame:
    """Each region's published total against the sum of its days: what the daily series misses."""
    docs = latest_region_docs(feed)
    days = daily_from_docs(docs).groupBy(F.col("region").alias("of")).agg(F.sum("kasus_baru").alias("sum"))
    total = F.coalesce("sum", F.lit(0).cast("long"))
    published = docs.select("region", "doc.kasus_total", "doc.kasus_tanpa_tgl")
    return published.join(days, F.col("region").eqNullSafe(F.col("of")), "left").select(
        "region", "kasus_total", "kasus_tanpa_tgl", total.alias("jumlah_harian"),
        (F.col("kasus_total") - F.coalesce("kasus_tanpa_tgl", F.lit(0)) - total).alias("selisih"))


def document_report(feed: DataFrame) -> DataFrame:
    """One row per document with its top-level fields, or its whole text if it is unreadable."""
    return feed.select("doc_id", *(c.alias(n) for n, c in document_fields().items()),
                       F.when(~is_object(), F.col("body")).alias("unreadable"))


def document_files_job(spark: SparkSession, path: str, out: str) -> dict[str, str]:
    """Read landed JSON document files, write the report on them and the daily table."""
    feed = scan_case_documents(spark, path)
    return {"documents": write_table(document_report(feed), f"{out}/documents"),
            "daily": write_table(daily(feed), f"{out}/daily")}


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per region: documents, unreadable ones, and gaps and repeats in the chosen series."""
    docs = feed.filter((F.col("kind") == "region") & F.col("region").isNotNull()).withColumn("reason", unusable())
    counts = docs.groupBy("region").agg(F.count(F.lit(1)).alias("documents"),
                                        F.count_if(F.col("reason").isNotNull()).alias("invalid"))
    chosen = latest_region_docs(feed)
    recs = chosen.select("region", F.explode("doc.list_perkembangan").alias("r"))
    per_day = (recs.filter(F.col("r.tanggal").isNotNull())
               .groupBy("region", utc_date_from_millis("r.tanggal").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    series = per_day.groupBy("region").agg(
        F.count(F.lit(1)).alias("days"), F.min("d").alias("first_day"), F.max("d").alias("last_day"),
        F.count_if(F.col("n") > 1).alias("repeated_days"))
    nulls = recs.groupBy("region").agg(F.count_if(F.col("r.KASUS").isNull()).alias("null_cases"))
    # A chosen document without any day has zero days, not unknown ones.
    none = {c: 0 for c in ("days", "repeated_days", "null_cases")}
    stats = chosen.select("region").join(series, "region", "left").join(nulls, "region", "left").na.fill(none)
    return (counts.join(stats, "region", "left")
            .select("region", "documents", "invalid", (F.col("documents") - F.col("invalid")).alias("valid"),
                    "days", "first_day", "last_day",
                    F.when(F.col("days") == 0, 0).otherwise(F.datediff("last_day", "first_day") + 1 - F.col("days"))
                    .cast("long").alias("missing_days"),
                    "repeated_days", "null_cases"))


def weekly_iso(daily_rows: DataFrame) -> DataFrame:
    """Sunday-ending weekly sums per region, empty weeks filled, with last week's sum."""
    filled = ts.resample_weekly(daily_rows, ["region"], "tanggal", "kasus_baru")
    prev = ts.previous_value(["region"], ["week_end"], "jumlah").cast("long")
    return (filled.select("region", "week_end", F.year("week_end").alias("tahun"),
                          F.weekofyear("week_end").alias("pekan_ke"), "jumlah", prev.alias("jumlah_pekanlalu"))
            .withColumn("lebih_baik", ts.improved_flag("jumlah", "jumlah_pekanlalu")))


def weekly_ordinal(daily_rows: DataFrame, year: int | None = None) -> DataFrame:
    """Seven-day blocks from each 1 January; compared with the previous present block."""
    weekly = (reshape.weighted_count(daily_rows, ["region", F.year("tanggal").alias("tahun"),
                                                  ordinal_week("tanggal").alias("pekan_ke")], "kasus_baru", "jumlah")
              .withColumn("jumlah", F.col("jumlah").cast("long")))
    prev = ts.previous_value(["region"], ["tahun", "pekan_ke"], "jumlah").cast("long")
    out = (weekly.withColumn("jumlah_pekanlalu", prev)
           .withColumn("lebih_baik", ts.improved_flag("jumlah", "jumlah_pekanlalu")))
    return out.filter(F.col("tahun") == year) if year is not None else out


def cumulative(daily_rows: DataFrame) -> DataFrame:
    """Running active, recovered and died totals per region; NULL counts as 0."""
    keys, order = ["region"], ["tanggal"]
    return daily_rows.select(
        "region", "tanggal",
        ts.running_balance(keys, order, "kasus_baru", ["sembuh", "meninggal"]).cast("long").alias("akumulasi_aktif"),
        ts.running_sum(keys, order, F.coalesce("sembuh", F.lit(0))).cast("long").alias("akumulasi_sembuh"),
        ts.running_sum(keys, order, F.coalesce("meninggal", F.lit(0))).cast("long").alias("akumulasi_meninggal"))


def cumulative_long(cum: DataFrame) -> DataFrame:
    """Long form: one row per (region, tanggal, kategori)."""
    long = reshape.unpivot_measures(cum, ["region", "tanggal"],
                                    ["akumulasi_aktif", "akumulasi_sembuh", "akumulasi_meninggal"], "kategori", "jumlah")
    return long.withColumn("kategori", strip_prefix(F.col("kategori"), "akumulasi_"))


def latest_status(cum: DataFrame, n: int = 5) -> DataFrame:
    """Each region's ``n`` latest cumulative rows (a per-region limit, not a global sort)."""
    w = Window.partitionBy("region").orderBy(F.col("tanggal").desc())
    return (cum.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
            .orderBy("region", "tanggal"))


def peak_week(weekly: DataFrame) -> DataFrame:
    """The week with the most new cases per region and year; ties to the earliest week."""
    best = weekly.groupBy("region", "tahun").agg(
        F.max_by(F.struct("week_end", "pekan_ke", "jumlah"),
                 F.struct(F.col("jumlah"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("week_end")))).alias("b"))
    return best.select("region", "tahun", "b.week_end", "b.pekan_ke", "b.jumlah")


def ingest_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Read the feed, write quarantined documents, the daily table and its quality report."""
    feed = read_table(spark, base, "case_feed")
    paths = {"quarantine": f"{out}/quarantine", "daily": f"{out}/daily", "quality": f"{out}/quality"}
    write_table(quarantine(feed), paths["quarantine"])
    write_table(daily(feed), paths["daily"])
    write_table(feed_quality(feed), paths["quality"])
    return paths


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "case_feed")


def run_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    paths = ingest_job(spark, base, run_dir(spark, "case_daily_ingest"))
    return spark.read.parquet(paths["daily"])


def run_key_profile(spark: SparkSession, base: str) -> DataFrame:
    return key_profile(_feed(spark, base))


def run_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions(_feed(spark, base))


def run_published_check(spark: SparkSession, base: str) -> DataFrame:
    return published_check(_feed(spark, base))


def run_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    return feed_quality(_feed(spark, base))


def run_national_summary(spark: SparkSession, base: str) -> DataFrame:
    return national_summary(_feed(spark, base))


def run_region_summary(spark: SparkSession, base: str) -> DataFrame:
    return region_summary(_feed(spark, base))


def run_weekly_iso(spark: SparkSession, base: str) -> DataFrame:
    return weekly_iso(daily(_feed(spark, base)))


def run_weekly_ordinal(spark: SparkSession, base: str) -> DataFrame:
    return weekly_ordinal(daily(_feed(spark, base)))


def run_cumulative(spark: SparkSession, base: str) -> DataFrame:
    return cumulative(daily(_feed(spark, base)))


def run_cumulative_long(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_long(cumulative(daily(_feed(spark, base))))


def run_latest_status(spark: SparkSession, base: str) -> DataFrame:
    return latest_status(cumulative(daily(_feed(spark, base))))


def run_peak_week(spark: SparkSession, base: str) -> DataFrame:
    return peak_week(weekly_iso(daily(_feed(spark, base))))


_VALID_REGION_DOCS = """
docs AS (
  SELECT doc_id, region, fetched_at, body FROM case_feed
  WHERE kind = 'region'
    AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.list_perkembangan') = 'ARRAY' ELSE false END)
), latest AS (
  SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY region ORDER BY fetched_at DESC, doc_id DESC) = 1
)"""

DAILY_SQL = f"""
WITH {_VALID_REGION_DOCS}, recs AS (
  SELECT region, pos, json_extract(body, '$.list_perkembangan[' || pos || ']') AS r
  FROM (SELECT region, body, unnest(range(CAST(json_array_length(body, '$.list_perkembangan') AS BIGINT))) AS pos FROM latest)
), typed AS (
  SELECT region, pos, CAST(epoch_ms(CAST(r->>'tanggal' AS BIGINT)) AS DATE) AS tanggal,
         CAST(r->>'KASUS' AS BIGINT) AS kasus_baru, CAST(r->>'MENINGGAL' AS BIGINT) AS meninggal,
         CAST(r->>'SEMBUH' AS BIGINT) AS sembuh
  FROM recs WHERE r->>'tanggal' IS NOT NULL
)
SELECT region, tanggal, kasus_baru, meninggal, sembuh FROM typed
QUALIFY row_number() OVER (PARTITION BY region, tanggal ORDER BY pos) = 1
"""

REGION_SUMMARY_SQL = f"""
WITH {_VALID_REGION_DOCS}
SELECT region, CAST(body->>'kasus_total' AS BIGINT) AS kasus_total,
       CAST(body->>'meninggal_persen' AS DOUBLE) AS meninggal_persen,
       CAST(body->>'sembuh_persen' AS DOUBLE) AS sembuh_persen
FROM latest
"""

NATIONAL_SUMMARY_SQL = """
SELECT doc_id, fetched_at, CAST(body->>'$.update.penambahan.tanggal' AS DATE) AS tanggal,
       CAST(body->>'$.update.penambahan.jumlah_sembuh' AS BIGINT) AS jumlah_sembuh,
       CAST(body->>'$.update.penambahan.jumlah_meninggal' AS BIGINT) AS jumlah_meninggal,
       CAST(body->>'$.update.total.jumlah_positif' AS BIGINT) AS total_positif,
       CAST(body->>'$.update.total.jumlah_meninggal' AS BIGINT) AS total_meninggal
FROM case_feed WHERE kind = 'national' AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
"""

KEY_PROFILE_SQL = """
SELECT kind, key, CAST(count(*) AS BIGINT) AS documents
FROM (SELECT DISTINCT doc_id, kind, unnest(json_keys(body)) AS key FROM case_feed
      WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
GROUP BY kind, key
"""

def _with_daily(body: str) -> str:
    inner = DAILY_SQL.strip()[len("WITH "):]
    head, _, select = inner.rpartition("\nSELECT region, tanggal, kasus_baru")
    return f"WITH {head},\ndaily AS (SELECT region, tanggal, kasus_baru{select})\n{body}"


CUMULATIVE_SQL = _with_daily("""
SELECT region, tanggal,
  CAST(sum(coalesce(kasus_baru, 0) - coalesce(sembuh, 0) - coalesce(meninggal, 0)) OVER w AS BIGINT) AS akumulasi_aktif,
  CAST(sum(coalesce(sembuh, 0)) OVER w AS BIGINT) AS akumulasi_sembuh,
  CAST(sum(coalesce(meninggal, 0)) OVER w AS BIGINT) AS akumulasi_meninggal
FROM daily
WINDOW w AS (PARTITION BY region ORDER BY tanggal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

WEEKLY_ISO_SQL = _with_daily("""
, weekly AS (
  SELECT region, tanggal + CAST((7 - isodow(tanggal)) % 7 AS INTEGER) AS week_end,
         sum(coalesce(kasus_baru, 0)) AS jumlah
  FROM daily GROUP BY 1, 2
), spine AS (
  SELECT region, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM weekly GROUP BY region
), filled AS (
  SELECT s.region, s.week_end, CAST(coalesce(w.jumlah, 0) AS BIGINT) AS jumlah
  FROM spine s LEFT JOIN weekly w ON s.region = w.region AND s.week_end = w.week_end
)
SELECT region, week_end, CAST(year(week_end) AS INTEGER) AS tahun, CAST(weekofyear(week_end) AS INTEGER) AS pekan_ke,
       jumlah, CAST(coalesce(lag(jumlah) OVER (PARTITION BY region ORDER BY week_end), 0) AS BIGINT) AS jumlah_pekanlalu,
       jumlah < coalesce(lag(jumlah) OVER (PARTITION BY region ORDER BY week_end), 0) AS lebih_baik
FROM filled
""").replace("\n, weekly AS", ", weekly AS").replace(")\n, weekly", "), weekly")

WEEKLY_ORDINAL_SQL = _with_daily("""
, weekly AS (
  SELECT region, CAST(year(tanggal) AS INTEGER) AS tahun, CAST((dayofyear(tanggal) - 1) // 7 + 1 AS INTEGER) AS pekan_ke,
         CAST(sum(coalesce(kasus_baru, 0)) AS BIGINT) AS jumlah
  FROM daily GROUP BY 1, 2, 3
)
SELECT region, tahun, pekan_ke, jumlah,
       CAST(coalesce(lag(jumlah) OVER (PARTITION BY region ORDER BY tahun, pekan_ke), 0) AS BIGINT) AS jumlah_pekanlalu,
       jumlah < coalesce(lag(jumlah) OVER (PARTITION BY region ORDER BY tahun, pekan_ke), 0) AS lebih_baik
FROM weekly
""").replace(")\n, weekly", "), weekly")


def rolling_seven_day(daily_rows: DataFrame) -> DataFrame:
    """Per region and listed day: new cases summed over the 7 calendar days ending that day
    (days without a row count as 0) and their daily mean."""
    day_number = F.datediff(F.col("tanggal"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("region").orderBy(day_number).rangeBetween(-6, 0)
    total = F.sum(F.coalesce("kasus_baru", F.lit(0))).over(w).cast("long")
    return daily_rows.select("region", "tanggal", total.alias("kasus_7d"), (total / 7.0).alias("rata_rata_7d"))


def run_rolling_seven_day(spark: SparkSession, base: str) -> DataFrame:
    return rolling_seven_day(daily(_feed(spark, base)))


ROLLING_SEVEN_DAY_SQL = _with_daily("""
SELECT region, tanggal,
       CAST(sum(coalesce(kasus_baru, 0)) OVER w AS BIGINT) AS kasus_7d,
       sum(coalesce(kasus_baru, 0)) OVER w / 7.0 AS rata_rata_7d
FROM daily
WINDOW w AS (PARTITION BY region ORDER BY tanggal RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
""")


CUMULATIVE_LONG_SQL = _with_daily("""
, cum AS (
  SELECT region, tanggal,
    CAST(sum(coalesce(kasus_baru, 0) - coalesce(sembuh, 0) - coalesce(meninggal, 0)) OVER w AS BIGINT) AS aktif,
    CAST(sum(coalesce(sembuh, 0)) OVER w AS BIGINT) AS sembuh,
    CAST(sum(coalesce(meninggal, 0)) OVER w AS BIGINT) AS meninggal
  FROM daily
  WINDOW w AS (PARTITION BY region ORDER BY tanggal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT region, tanggal, 'aktif' AS kategori, aktif AS jumlah FROM cum
UNION ALL SELECT region, tanggal, 'sembuh', sembuh FROM cum
UNION ALL SELECT region, tanggal, 'meninggal', meninggal FROM cum
""").replace(")\\n, cum", "), cum")

LATEST_STATUS_SQL = _with_daily("""
, cum AS (
  SELECT region, tanggal,
    CAST(sum(coalesce(kasus_baru, 0) - coalesce(sembuh, 0) - coalesce(meninggal, 0)) OVER w AS BIGINT) AS akumulasi_aktif,
    CAST(sum(coalesce(sembuh, 0)) OVER w AS BIGINT) AS akumulasi_sembuh,
    CAST(sum(coalesce(meninggal, 0)) OVER w AS BIGINT) AS akumulasi_meninggal
  FROM daily
  WINDOW w AS (PARTITION BY region ORDER BY tanggal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT region, tanggal, akumulasi_aktif, akumulasi_sembuh, akumulasi_meninggal FROM cum
QUALIFY row_number() OVER (PARTITION BY region ORDER BY tanggal DESC) <= 5
ORDER BY region, tanggal
""").replace(")\\n, cum", "), cum")

PEAK_WEEK_SQL = _with_daily("""
, weekly AS (
  SELECT region, tanggal + CAST((7 - isodow(tanggal)) % 7 AS INTEGER) AS week_end,
         sum(coalesce(kasus_baru, 0)) AS jumlah
  FROM daily GROUP BY 1, 2
), spine AS (
  SELECT region, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM weekly GROUP BY region
), filled AS (
  SELECT s.region, s.week_end, CAST(coalesce(w.jumlah, 0) AS BIGINT) AS jumlah
  FROM spine s LEFT JOIN weekly w ON s.region = w.region AND s.week_end = w.week_end
)
SELECT region, CAST(year(week_end) AS INTEGER) AS tahun, week_end, CAST(weekofyear(week_end) AS INTEGER) AS pekan_ke,
       jumlah
FROM filled
QUALIFY row_number() OVER (PARTITION BY region, year(week_end) ORDER BY jumlah DESC, week_end) = 1
""").replace(")\n, weekly", "), weekly")

FEED_QUALITY_SQL = """
WITH region_rows AS (
  SELECT doc_id, region, fetched_at, body,
         (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.list_perkembangan') = 'ARRAY' ELSE false END) AS ok
  FROM case_feed WHERE kind = 'region' AND region IS NOT NULL
), counts AS (
  SELECT region, count(*) AS documents, count(*) FILTER (WHERE NOT ok) AS invalid FROM region_rows GROUP BY region
), latest AS (
  SELECT * FROM region_rows WHERE ok
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY fetched_at DESC, doc_id DESC) = 1
), recs AS (
  SELECT region, json_extract(body, '$.list_perkembangan[' || pos || ']') AS r
  FROM (SELECT region, body, unnest(range(CAST(json_array_length(body, '$.list_perkembangan') AS BIGINT))) AS pos
        FROM latest)
), per_day AS (
  SELECT region, CAST(epoch_ms(CAST(r->>'tanggal' AS BIGINT)) AS DATE) AS d, count(*) AS n
  FROM recs WHERE r->>'tanggal' IS NOT NULL GROUP BY 1, 2
), series AS (
  SELECT region, count(*) AS days, min(d) AS first_day, max(d) AS last_day, count(*) FILTER (WHERE n > 1) AS repeated_days
  FROM per_day GROUP BY region
), nulls AS (
  SELECT region, count(*) FILTER (WHERE r->>'KASUS' IS NULL) AS null_cases FROM recs GROUP BY region
)
SELECT c.region, CAST(c.documents AS BIGINT) AS documents, CAST(c.invalid AS BIGINT) AS invalid,
       CAST(c.documents - c.invalid AS BIGINT) AS valid,
       CAST(s.days AS BIGINT) AS days, s.first_day, s.last_day,
       CAST(date_diff('day', s.first_day, s.last_day) + 1 - s.days AS BIGINT) AS missing_days,
       CAST(s.repeated_days AS BIGINT) AS repeated_days, CAST(n.null_cases AS BIGINT) AS null_cases
FROM counts c LEFT JOIN latest l ON c.region = l.region
LEFT JOIN series s ON l.region = s.region LEFT JOIN nulls n ON l.region = n.region
"""

REVISIONS_SQL = """
WITH docs AS (
  SELECT doc_id, region, fetched_at, body,
         lag(doc_id) OVER (PARTITION BY region ORDER BY fetched_at, doc_id) AS before
  FROM case_feed
  WHERE kind = 'region'
    AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.list_perkembangan') = 'ARRAY' ELSE false END)
), recs AS (
  SELECT doc_id, pos, json_extract(body, '$.list_perkembangan[' || pos || ']') AS r
  FROM (SELECT doc_id, body, unnest(range(CAST(json_array_length(body, '$.list_perkembangan') AS BIGINT))) AS pos FROM docs)
), days AS (
  SELECT doc_id, CAST(epoch_ms(CAST(r->>'tanggal' AS BIGINT)) AS DATE) AS tanggal, CAST(r->>'KASUS' AS BIGINT) AS n
  FROM recs WHERE r->>'tanggal' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id, tanggal ORDER BY pos) = 1
), dates AS (
  SELECT d.doc_id, tanggal FROM docs d JOIN days USING (doc_id) WHERE before IS NOT NULL
  UNION SELECT d.doc_id, tanggal FROM docs d JOIN days e ON d.before = e.doc_id
)
SELECT d.doc_id, t.tanggal, d.region, d.fetched_at, o.n AS kasus_lama, c.n AS kasus_baru
FROM dates t JOIN docs d USING (doc_id)
LEFT JOIN days o ON o.doc_id = d.before AND o.tanggal = t.tanggal
LEFT JOIN days c ON c.doc_id = d.doc_id AND c.tanggal = t.tanggal
WHERE o.n IS DISTINCT FROM c.n
"""

PUBLISHED_CHECK_SQL = _with_daily("""
, sums AS (SELECT region, sum(kasus_baru) AS n FROM daily GROUP BY region),
published AS (SELECT region, CAST(body->>'kasus_total' AS BIGINT) AS total, CAST(body->>'kasus_tanpa_tgl' AS BIGINT) AS undated FROM latest)
SELECT p.region, total, undated, CAST(coalesce(n, 0) AS BIGINT), CAST(total - coalesce(undated, 0) - coalesce(n, 0) AS BIGINT)
FROM published p LEFT JOIN sums s ON p.region IS NOT DISTINCT FROM s.region
""")
