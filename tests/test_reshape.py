"""Column selection, renaming, pivots and grouped means."""

from warung.operators import reshape


def test_drop_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "tanggal long, KASUS long, AKUMULASI_KASUS long, DIRAWAT_OR_ISOLASI long")
    kept = reshape.drop_matching(df, prefixes=("AKUMULASI",), contains=("DIRAWAT",))
    assert kept.columns == ["tanggal", "KASUS"]
    renamed = reshape.rename_columns(kept, {"kasus": "kasus_baru"}, lower=True)
    assert renamed.columns == ["tanggal", "kasus_baru"]


def test_pivot_count_fills_zero_and_top_values(spark):
    df = spark.createDataFrame([("p1", "a", 1), ("p1", "b", 2), ("p2", "a", None), ("p2", "a", 3), ("p3", "c", 4)],
                               "product string, flag string, id long")
    wide = {r["product"]: r.asDict() for r in reshape.pivot_count(df, "product", "flag", "id", ["a", "b"]).collect()}
    assert wide["p1"] == {"product": "p1", "a": 1, "b": 1}
    assert wide["p2"] == {"product": "p2", "a": 1, "b": 0}
    assert wide["p3"] == {"product": "p3", "a": 0, "b": 0}
    assert reshape.top_values(df, "flag", 2) == ["a", "b"]


def test_group_mean_skips_text(spark):
    df = spark.createDataFrame([("x", 1.0, "t", 2), ("x", 3.0, "u", None)], "k string, v double, s string, n long")
    row = reshape.group_mean_numeric(df, ["k"]).first()
    assert row.asDict() == {"k": "x", "v": 2.0, "n": 2.0}
