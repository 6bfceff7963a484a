"""Ranks, fill values and tree settings on values at their limits."""

import tempfile

from pyspark.sql import functions as F
from warung.operators import cleanse, encode
from warung.sources.files import scan_csv, write_csv


def test_ranks_of_large_and_frequent_numbers(spark):
    big = 1 << 53
    df = spark.createDataFrame([(0, big), (1, big + 1), (2, -big - 1), (3, 5), (4, None), (5, big + 1)], "id long, n long")
    codes = {r.id: r.code for r in encode.rank_encode_long(df, "id", ["n"]).collect()}
    assert codes == {2: 0, 3: 1, 0: 2, 1: 3, 5: 3, 4: None}
    often = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 365243).otherwise(-F.col("id")).alias("days"))
    codes = {r.id: r.code for r in encode.rank_encode_long(often, "id", ["days"]).collect()}
    assert codes[0] == 2000 and codes[1] == 1999 and codes[3999] == 0


def test_columns_with_few_values_are_ranked_without_a_shuffle_of_rows(spark):
    rows = [(1, 0.0, "b", None), (2, -0.0, "a", None), (3, float("nan"), None, None), (4, None, "é", None), (4, 1.5, "B", None)]
    df = spark.createDataFrame(rows, "id int, x double, s string, none string")
    expected = sorted([(1, "x", 0), (2, "x", 0), (3, "x", 2), (4, "x", -1), (4, "x", 1), (1, "s", 2), (2, "s", 1), (3, "s", -1),
                       (4, "s", 3), (4, "s", 0), *((i, "none", -1) for i in (1, 2, 3, 4, 4))])
    for most in (0, 3, 100):
        found = encode.rank_encode_long(df, "id", ["x", "s", "none"], most).collect()
        assert sorted((r.id, r.column_name, -1 if r.code is None else r.code) for r in found) == expected
    plan = encode.rank_encode_long(df, "id", ["x", "s", "none"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "vkey" in plan


def test_a_median_between_whole_numbers_is_kept(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n long")
    filled = cleanse.fill_with(df, cleanse.medians(df, ["n"]))
    assert sorted(r.n for r in filled.collect()) == [1, 1.5, 2]


def test_quoted_text_survives_a_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    rows = [('say "hi", ok', "x"), ("plain", 'a "b"')]
    write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    assert sorted(tuple(r) for r in scan_csv(spark, path).collect()) == sorted(rows)


def test_a_new_file_changes_the_key_of_remembered_results(spark):
    from warung.sources.tables import table_version

    path = tempfile.mkdtemp(prefix="version-") + "/t"
    spark.range(3).write.parquet(path)
    before = table_version(spark.read.parquet(path))
    assert table_version(spark.read.parquet(path)) == before
    spark.range(3).write.mode("append").parquet(path)
    assert table_version(spark.read.parquet(path)) != before
