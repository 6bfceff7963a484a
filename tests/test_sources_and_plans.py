"""Sources, sinks and plan shapes."""

import tempfile

from tests.helpers import assert_same_rows, data_dir
from warung.plans import cases, market, participants, retail
from warung.sources.files import scan_csv_multiline, write_csv
from warung.sources.schemas import PARTICIPANTS
from warung.sources.tables import read_table


def test_multiline_csv_round_trip(spark):
    people = read_table(spark, data_dir("odd"), "participants")
    out = write_csv(people, tempfile.mkdtemp(prefix="csv-") + "/participants")
    back = scan_csv_multiline(spark, out, PARTICIPANTS)
    # CSV has one spelling for NULL and the empty string, so empties come back as NULL.
    as_null = [tuple(None if v == "" else v for v in r) for r in people.collect()]
    assert_same_rows(back.collect(), as_null)
    enriched = [tuple(None if v == "" else v for v in r) for r in participants.enrich(people).collect()]
    assert_same_rows(participants.enrich(back).collect(), enriched)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark):
    plan = _plan(retail.run_yearly_sales(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Order Finished)]" in plan


def test_date_range_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(retail.run_subcategory_burn_rate(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,2012-01-01)" in plan and "LessThan(order_date,2013-01-01)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(market.run_payment_delay(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<created_at:timestamp_ntz,paid_at:timestamp_ntz>" in plan


def test_no_python_evaluation_in_plans(spark):
    base = data_dir("sf0.01")
    for fn in (retail.run_top_customers_by_year, market.run_resellers, market.run_seller_weekly_sales,
               cases.run_weekly_iso, participants.run_enrichment):
        plan = _plan(fn(spark, base))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_survive_repartitioning(spark):
    base = data_dir("sf0.01")
    orders = read_table(spark, base, "market_orders")
    users = read_table(spark, base, "market_users")
    a = market.dropshippers(orders, users).collect()
    b = market.dropshippers(orders.repartition(13), users.repartition(5)).collect()
    assert_same_rows(a, b)


def test_json_documents_read_like_parsed_bodies(spark):
    from pyspark.sql import functions as F

    from warung.sources.case_feed import REGION_BODY, with_region_doc
    from warung.sources.files import scan_json_documents

    feed = read_table(spark, data_dir("sf0.01"), "case_feed")
    good = with_region_doc(feed).filter(F.col("reason").isNull())
    want = sorted((r.doc.kasus_total, len(r.doc.list_perkembangan)) for r in good.collect())
    lines = tempfile.mkdtemp(prefix="docs-") + "/lines"
    good.select("body").write.text(lines)
    docs = scan_json_documents(spark, lines, REGION_BODY, multiline=False)
    assert sorted((r.kasus_total, len(r.list_perkembangan)) for r in docs.collect()) == want
    one_per_file = tempfile.mkdtemp(prefix="docs-")
    for i, row in enumerate(good.select("body").collect()):
        with open(f"{one_per_file}/doc-{i}.json", "w") as out:
            out.write(row.body.replace(",", ",\n  "))
    docs = scan_json_documents(spark, one_per_file, REGION_BODY)
    assert sorted((r.kasus_total, len(r.list_perkembangan)) for r in docs.collect()) == want and want
