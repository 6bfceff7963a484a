"""Hand-built rows for the tricky cases: bands, quantiles, weeks, text rules, reports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from warung.functions.bands import AMOUNT_BAND_OTHER, AMOUNT_BANDS, COUNT_BAND_OTHER, COUNT_BANDS, band
from warung.functions.dates import days_between, parse_day_month_year
from warung.functions.numbers import percent_ratio
from warung.models.metrics import class_report, confusion, micro_scores
from warung.operators import cleanse, encode, profile
from warung.operators.quantiles import exact_quantiles
from warung.plans import cases, customers, market, participants, retail, subscribers
from warung.sources.schemas import MARKET_ORDERS, MARKET_USERS, RETAIL_ORDERS


def col_values(df, c):
    return [r[c] for r in df.collect()]


def test_postal_code_and_city(spark):
    # Invented addresses.
    df = spark.createDataFrame([("Jl. Mawar 5\nBandung, JB 04123",), ("Jl. A\nKota B, Blok C, JB 1",), ("Jl. Mawar",),
                                ("Jl. B\r\nKota Ĉ, JB 2",), (None,)], "address string")
    out = df.select(participants.postal_code(F.col("address")).alias("p"),
                    participants.city(F.col("address")).alias("c")).collect()
    assert [(r.p, r.c) for r in out] == [("04123", "Bandung"), ("1", "Kota B, Blok C"), (None, None),
                                         ("2", "Kota Ĉ"), (None, None)]


def test_clean_phone(spark):
    # Invented phone numbers.
    df = spark.createDataFrame([("+62-811 222",), ("+62 (021) 555-0100",), ("(62) 811",), ("62 890 1",), (None,)],
                               "p string")
    assert col_values(df.select(participants.clean_phone(F.col("p")).alias("x")), "x") == [
        "0811222", "00215550100", "62811", "08901", None]


def test_team_name_and_email(spark):
    # Invented people and institutions.
    rows = [("Ayu", "Lestari", "Korea Selatan", "Universitas Bina Karya"),
            ("Ayu", "Lestari", "Jepang", "Universitas Bina Karya"),
            ("Ayu", "Lestari", "Korea Selatan", "PT Maju Jaya"),
            (None, "Lestari", "Jepang", "PT Maju Jaya")]
    df = spark.createDataFrame(rows, "f string, l string, c string, i string")
    out = df.select(participants.team_name(F.col("f"), F.col("l"), F.col("c"), F.col("i")).alias("t"),
                    participants.email(F.col("f"), F.col("l"), F.col("c"), F.col("i")).alias("e")).collect()
    assert out[0].t == "AL-Korea Selatan-UBK"
    assert [r.e for r in out] == ["ayulestari@ubk.ac.ks", "ayulestari@ubk.ac.jep", "ayulestari@pmj.com", None]
    assert out[3].t is None


def test_dates(spark):
    df = spark.createDataFrame([("5 Feb 1991",), ("05 Feb 1991",), ("1991-02-05",), (None,)], "s string")
    assert col_values(df.select(parse_day_month_year(F.col("s")).alias("d")), "d") == [
        dt.date(1991, 2, 5), dt.date(1991, 2, 5), None, None]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert ts.select(days_between("b", "a").alias("d")).first().d == 1


def test_valid_ids(spark):
    df = spark.createDataFrame([("45123456789",), ("45123456789X",), ("4512345678",), ("145123456789",)], "customerID string")
    assert col_values(df.select(subscribers.id_is_valid().alias("v")), "v") == [True, True, False, False]
    assert col_values(df.select(subscribers.id_is_valid(full_match=True).alias("v")), "v") == [True, False, False, False]


def test_churn_flag_at_cutoff(spark):
    cutoff = 1533081600000
    df = spark.createDataFrame([(cutoff,), (cutoff + 1,), (None,)], "Last_Transaction long")
    assert col_values(df.select(customers.churn_flag().alias("f")), "f") == [True, False, None]


def test_count_and_amount_bands(spark):
    counts = spark.createDataFrame([(v,) for v in [0, 1, 3, 4, 10, 11, None]], "v long")
    got = col_values(counts.select(band(F.col("v"), COUNT_BANDS, COUNT_BAND_OTHER).alias("b")), "b")
    assert [g[0] for g in got] == ["5", "1", "2", "3", "4", "5", "5"]
    amounts = spark.createDataFrame([(float(v) if v is not None else None,) for v in
                                     [99_999, 100_000, 200_000, 225_000, 250_000, 250_001, 10_000_000, None]], "v double")
    got = col_values(amounts.select(band(F.col("v"), AMOUNT_BANDS, AMOUNT_BAND_OTHER).alias("b")), "b")
    assert [g[0] for g in got] == ["8", "1", "1", "8", "8", "2", "7", "8"]
    from warung.functions.bands import amount_band
    closed = col_values(amounts.select(amount_band(F.col("v"), contiguous=True).alias("b")), "b")
    assert [g[0] if g else None for g in closed] == [None, "1", "1", "1", "1", "2", "7", None]


def test_latest_per_key_tiebreak(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", 1, "w")], "k string, t int, v string")
    out = {r.k: r.v for r in cleanse.latest_per_key(df, ["k"], "t", tiebreak=["v"]).collect()}
    assert out == {"a": "z", "b": "w"}


def test_median_mode_fences_whiskers(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "a"), (10.0, "b"), (None, None)], "x double, s string")
    assert cleanse.medians(df, ["x"]) == {"x": 2.5}
    assert cleanse.modes(df, ["s"]) == {"s": "a"}
    q1, q3, lo, hi = cleanse.iqr_fences(df, ["x"])["x"]
    assert (q1, q3, lo, hi) == (1.75, 4.75, -2.75, 9.25)
    capped = col_values(cleanse.cap_outliers(df, {"x": (q1, q3, lo, hi)}), "x")
    assert capped == [1.0, 2.0, 3.0, 9.25, None]
    box = profile.box_stats(df, ["x"]).first()
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (1.0, 3.0, 1)


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 700)]).tolist()
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    # A tiny sketch accuracy forces brackets that can miss, exercising the widening path.
    for accuracy in (100_000, 10):
        got = exact_quantiles(df, ["v"], probs, accuracy=accuracy)["v"]
        assert got == pytest.approx(np.quantile(values, probs).tolist(), abs=1e-12)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, "Yes"), (10.0, "Yes"), (5.0, "No")], "v double, Churn string")
    out = profile.histogram_by_class(df, ["v"], "Churn", 20).collect()
    yes = {r.bin: r.rows for r in out if r.Churn == "Yes"}
    assert yes[1] == 1 and yes[20] == 1 and sum(yes.values()) == 2 and len(yes) == 20
    no = [r for r in out if r.Churn == "No"]
    assert sum(r.rows for r in no) == 1 and min(r.lo for r in no) == 4.5


def test_standardize_whole_cells(spark):
    df = spark.createDataFrame([("Iya",), ("Iya x",), ("Wanita",)], "g string")
    assert col_values(cleanse.standardize_values(df, subscribers.STANDARD_VALUES), "g") == ["Yes", "Iya x", "Female"]


def test_unlabelled_latest_row_drops_id(spark):
    from warung.sources.schemas import SUBSCRIBERS_RAW
    base = {f.name: None for f in SUBSCRIBERS_RAW.fields}
    older = dict(base, UpdatedAt=202005, customerID="45000000001", Churn="Yes", tenure=5.0, MonthlyCharges=1.0,
                 TotalCharges=1.0)
    newer = dict(older, UpdatedAt=202006, Churn=None)
    keep = dict(older, customerID="45000000002")
    df = spark.createDataFrame([older, newer, keep], SUBSCRIBERS_RAW)
    out = subscribers.cleanse_subscribers(df, checkpoint=False).collect()
    assert [r.customerID for r in out] == ["45000000002"]


def _daily(spark, rows):
    return spark.createDataFrame([("r", d, k, None, None) for d, k in rows],
                                 "region string, tanggal date, kasus_baru long, meninggal long, sembuh long")


def test_weekly_iso_and_ordinal(spark):
    d = _daily(spark, [(dt.date(2020, 12, 31), 5), (dt.date(2021, 1, 1), 7), (dt.date(2021, 1, 12), 4)])
    iso = [(r.tahun, r.pekan_ke, r.jumlah, r.jumlah_pekanlalu, r.lebih_baik)
           for r in cases.weekly_iso(d).orderBy("week_end").collect()]
    assert iso == [(2021, 53, 12, 0, False), (2021, 1, 0, 12, True), (2021, 2, 4, 0, False)]
    ordn = [(r.tahun, r.pekan_ke, r.jumlah, r.jumlah_pekanlalu, r.lebih_baik)
            for r in cases.weekly_ordinal(d).orderBy("tahun", "pekan_ke").collect()]
    assert ordn == [(2020, 53, 5, 0, False), (2021, 1, 7, 5, False), (2021, 2, 4, 7, True)]


def test_cumulative_totals(spark):
    d = spark.createDataFrame([("r", dt.date(2021, 1, 1), 10, 0, 0), ("r", dt.date(2021, 1, 2), 5, 1, 3),
                               ("r", dt.date(2021, 1, 3), None, None, None)],
                              "region string, tanggal date, kasus_baru long, meninggal long, sembuh long")
    out = cases.cumulative(d).orderBy("tanggal").collect()
    assert [r.akumulasi_aktif for r in out] == [10, 11, 11]
    assert all(r.akumulasi_aktif + r.akumulasi_sembuh + r.akumulasi_meninggal == t for r, t in zip(out, [10, 15, 15]))


def _retail(spark, rows):
    full = [(r + (None,) * 8)[:8] for r in rows]
    return spark.createDataFrame(full, RETAIL_ORDERS)


def test_retail_counts_lines_and_null_burn_rate(spark):
    fin = "Order Finished"
    d = dt.date(2011, 3, 1)
    df = _retail(spark, [(1, fin, d, "A", Decimal("10.00"), Decimal("1.0000")),
                         (1, fin, d, "A", Decimal("10.00"), Decimal("1.0000")),
                         (2, "order finished", d, "B", Decimal("5.00"), None),
                         (3, fin, dt.date(2012, 1, 1), "C", Decimal("0.00"), Decimal("2.0000"))])
    sales = {r.years: r.number_of_order for r in retail.yearly_sales(df).collect()}
    assert sales == {2011: 2, 2012: 1}
    burn = {r.years: r.burn_rate_percentage for r in retail.burn_rate(df).collect()}
    assert burn == {2011: Decimal("10.00"), 2012: None}


def test_percent_ratio_rounds_half_away_exactly(spark):
    df = spark.createDataFrame([(Decimal("1.0050"), Decimal("100.00")), (Decimal("-1.0050"), Decimal("100.00")),
                                (Decimal("1.0049"), Decimal("100.00")), (Decimal("2.0000"), Decimal("3.00"))],
                               "p decimal(28,4), s decimal(28,2)")
    got = col_values(df.select(percent_ratio(F.col("p"), F.col("s"), 4, 2).alias("r")), "r")
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), Decimal("66.67")]


def _orders(spark, rows):
    return spark.createDataFrame(rows, MARKET_ORDERS)


def test_high_value_and_dropshipper_edges(spark):
    t0 = dt.datetime(2020, 1, 1)
    users = spark.createDataFrame([(1, "U1", "100"), (2, "U2", "100"), (3, "U3", "100")], MARKET_USERS)
    rows = [(i, 9, 1, str(i), Decimal("3000000.00"), t0, t0, None) for i in range(5)]            # exactly 5 orders
    rows += [(10 + i, 9, 2, str(i), Decimal("2000000.00") if i == 0 else Decimal("5000000.00"), t0, t0, None)
             for i in range(6)]                                                                 # minimum equals floor
    rows += [(20 + i, 9, 3, None if i == 9 else str(i), Decimal("1.00"), t0, t0, None) for i in range(10)]
    orders = _orders(spark, rows)
    assert market.high_value_buyers(orders, users).count() == 0
    assert market.dropshippers(orders, users).count() == 0


def test_label_and_rank_codes(spark):
    df = spark.createDataFrame([("Yes", 10), ("No", 2), ("Yes", 2), (None, 1)], "s string, n long")
    codes = {(r.column_name, r.value): r.code for r in encode.value_codes(df, ["s"]).collect()}
    assert codes == {("s", "No"): 0, ("s", "Yes"): 1}
    long = encode.rank_encode_long(df.withColumn("id", F.monotonically_increasing_id()), "id", ["n", "s"])
    got = sorted((r.column_name, r.code) for r in long.collect() if r.column_name == "n")
    assert got == [("n", 0), ("n", 1), ("n", 1), ("n", 2)]


def test_metrics_on_constant_predictions(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    cm = confusion(df, by=[])
    assert sorted((r.actual, r.predicted, r.rows) for r in cm.collect()) == [(0, 0, 3), (0, 1, 0), (1, 0, 2), (1, 1, 0)]
    micro = micro_scores(cm, []).first()
    assert (micro.accuracy, micro.micro_precision, micro.micro_recall) == (0.6, 0.6, 0.6)
    rep = {r["class"]: r for r in class_report(cm, []).collect()}
    assert (rep[1].precision, rep[1].recall, rep[1].f1) == (0.0, 0.0, 0.0)
    assert rep[0].support == 3 and rep[0].accuracy == 0.6


def test_repeat_purchase_interval_edges(spark):
    # Invented orders: a duplicated row, two orders on one day, a buyer with one order,
    # rows without buyer or time, and a gap that crosses a month end.
    def order(oid, buyer, created):
        return (oid, 1, buyer, "10110", Decimal("5.00"), created, None, None)

    rows = [
        order(1, 7, dt.datetime(2019, 6, 30, 23, 0)),
        order(1, 7, dt.datetime(2019, 6, 30, 23, 0)),
        order(2, 7, dt.datetime(2019, 7, 2, 1, 0)),
        order(3, 7, dt.datetime(2019, 7, 2, 5, 0)),
        order(4, 8, dt.datetime(2019, 6, 5, 8, 0)),
        order(5, 9, dt.datetime(2019, 7, 1, 0, 0)),
        order(6, 9, dt.datetime(2019, 7, 11, 0, 0)),
        order(7, None, dt.datetime(2019, 6, 1, 0, 0)),
        order(8, 9, None),
    ]
    out = {r.cohort: r for r in market.repeat_purchase_interval(
        spark.createDataFrame(rows, MARKET_ORDERS)).collect()}
    assert sorted(out) == [201906, 201907]
    june, july = out[201906], out[201907]
    # Buyer 7: gaps of 2 and 0 days; buyer 8 has a single order.
    assert (june.buyers, june.repeat_buyers, june.intervals) == (2, 1, 2)
    assert june.repeat_share == pytest.approx(0.5)
    assert june.avg_interval_days == pytest.approx(1.0)
    assert june.avg_buyer_interval_days == pytest.approx(1.0)
    # Buyer 9: one gap of 10 days; the order without a time is left out.
    assert (july.buyers, july.repeat_buyers, july.intervals) == (1, 1, 1)
    assert july.avg_interval_days == pytest.approx(10.0)


def test_repeat_purchase_interval_single_orders(spark):
    # Invented orders: every buyer orders once, so there is no interval to average.
    rows = [(i, 1, 100 + i, "10110", Decimal("1.00"), dt.datetime(2020, 1, i), None, None) for i in range(1, 4)]
    (r,) = market.repeat_purchase_interval(spark.createDataFrame(rows, MARKET_ORDERS)).collect()
    assert (r.cohort, r.buyers, r.repeat_buyers, r.intervals) == (202001, 3, 0, 0)
    assert r.avg_interval_days is None and r.avg_buyer_interval_days is None
