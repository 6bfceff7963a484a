"""Case-feed documents with faults.  All bodies here are made up for the test, some deliberately damaged."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from warung.plans import cases
from warung.sources.files import scan_case_documents
from warung.sources.schemas import CASE_FEED
from warung.streaming import jobs

DAY = 86_400_000


def _feed(spark, rows):
    named = [(i, kind, region, f"2021-01-{i + 1:02d} 00:00:00", body) for i, (kind, region, body) in enumerate(rows)]
    df = spark.createDataFrame(named, "doc_id long, kind string, region string, fetched_at string, body string")
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_FEED.fields))


def _body(total, *cases_of_days):
    days = ",".join(f'{{"tanggal": {DAY * i}, "KASUS": {n}, "SEMBUH": 1}}' for i, n in enumerate(cases_of_days))
    return f'{{"kasus_total": {total}, "list_perkembangan": [{days}]}}'


@pytest.fixture
def feed(spark):
    return _feed(spark, [
        ("region", "A", _body(5, 2, 3)),
        ("region", "A", _body('"12 kasus"', 4, '"many"')),   # mistyped fields: read as null
        ("region", "B", _body(1, 1)[:-4]),                    # cut short
        ("region", "C", "[]"),
        ("region", "D", _body(0)),                            # no days
        ("region", None, _body(1, 1)),
        ("national", None, '{"update": {"penambahan": {"tanggal": "2021-01-02", "jumlah_dirawat": "?", "jumlah_sembuh": 7}}}'),
        ("national", None, '{"update": '),
    ])


def test_a_mistyped_field_spares_its_document(feed):
    rows = {(r.region, str(r.tanggal)): r.kasus_baru for r in cases.daily(feed).collect()}
    assert rows == {("A", "1970-01-01"): 4, ("A", "1970-01-02"): None, (None, "1970-01-01"): 1}
    assert {(r.region, r.kasus_total) for r in cases.region_summary(feed).collect()} == {("A", None), ("D", 0), (None, 1)}
    assert [r.jumlah_sembuh for r in cases.national_summary(feed).collect()] == [7]


def test_every_unusable_document_is_set_aside(feed):
    assert {r.doc_id for r in cases.quarantine(feed).collect()} == {2, 3, 7}


def test_quality_counts_a_document_without_days(feed):
    rows = {r.region: r for r in cases.feed_quality(feed).collect()}
    assert (rows["D"].days, rows["D"].null_cases, rows["D"].missing_days) == (0, 0, 0)
    assert rows["C"].days is None and rows["A"].null_cases == 1


def test_stream_forgets_days_that_a_newer_document_lacks(spark):
    work = tempfile.mkdtemp(prefix="faults-")
    run = lambda: jobs.case_daily_upsert(spark, f"{work}/in", f"{work}/ckpt", f"{work}/table", f"{work}/bad")
    both = _feed(spark, [("region", "A", _body(3, 3)), ("region", "A", _body(0))])
    for i, left in ((0, 1), (1, 0)):
        both.filter(F.col("doc_id") == i).coalesce(1).write.mode("append").parquet(f"{work}/in")
        assert os.path.isdir(f"{work}/in") and run().count() == left


def test_a_body_is_one_object_as_a_whole(spark):
    good = ['{"a": 1, "a": 2}', ' \n{"a":\n{"b": 1, "b": 1}} \r\n']
    bad = ['{"a": 1} rest', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "[1]", "3", "null", "", '{"a": ', "{'a': 1}"]
    feed = _feed(spark, [("national", None, body) for body in good + bad])
    report = {r.doc_id: r.unreadable for r in cases.document_report(feed).collect()}
    assert report == {i: None if i < len(good) else body for i, body in enumerate(good + bad)}
    assert [tuple(r) for r in cases.key_profile(feed).collect()] == [("national", "a", 2)]


def test_revisions_between_documents_of_a_region(spark):
    feed = _feed(spark, [
        ("region", "A", _body(5, 2, 3, 4)), ("region", None, _body(1, 1)), ("region", "A", _body(5, 2, 3, 4)),  # landed twice
        ("region", "A", "cut"), ("region", "A", _body(5, 2, "null", 5)), ("region", "A", _body(5, 2)),
        ("region", None, _body(1, 0)), ("region", "A", _body(5, 2, 0))])
    found = {(r.doc_id, r.tanggal.day, r.region, r.kasus_lama, r.kasus_baru) for r in cases.revisions(feed).collect()}
    assert found == {(4, 2, "A", 3, None), (4, 3, "A", 4, 5), (5, 3, "A", 5, None), (6, 1, None, 1, 0), (7, 2, "A", None, 0)}


def test_published_totals_against_daily_sums(spark):
    feed = _feed(spark, [("region", "A", _body(9, 2, 3)), ("region", "B", _body("null", 1)), ("region", "C", _body(4)),
                         ("region", None, _body(1, 1).replace("{", '{"kasus_tanpa_tgl": 2, ', 1))])
    assert {tuple(r) for r in cases.published_check(feed).collect()} == {
        ("A", 9, None, 5, 4), ("B", None, None, 1, None), ("C", 4, None, 0, 4), (None, 1, 2, 1, -2)}


def test_document_files_keep_their_text(spark):
    work = tempfile.mkdtemp(prefix="documents-")
    feed = _feed(spark, [("region", "A/b: é", _body(5, 2)), ("region", None, '{"cut": \r\n"'), ("national", None, "\n\n{}\n")])
    feed.write.partitionBy("kind", "region", "fetched_at", "doc_id").text(f"{work}/landed")
    landed = scan_case_documents(spark, f"{work}/landed")
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, feed.collect()))
    paths = cases.document_files_job(spark, f"{work}/landed", f"{work}/out")
    assert spark.read.parquet(paths["documents"]).where("unreadable is not null").first()["unreadable"] == '{"cut": \r\n"'
    assert spark.read.parquet(paths["daily"]).count() == 1
