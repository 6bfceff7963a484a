"""Reproducible train/test assignment by key hash, approximate or exact in size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warung.functions.hashing import split_label
from warung.operators.quantiles import exact_quantiles


def key_hash(seed: int | str, key: F.Column) -> F.Column:
    """Integer of the first 8 hex digits of md5('<seed>:<key>') (0 to 2^32 - 1)."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_train_test(df: DataFrame, key: str, test_size: float, seed: int | str = 0, exact: bool = False,
                     test: str = "test", train: str = "train") -> DataFrame:
    """``df`` with a ``split`` column.

    ``exact=False``: a row is test when its hash bucket is below ``test_size``
    (the share is close to, not exactly, ``test_size``).  ``exact=True``: exactly
    the ``ceil(n * test_size)`` rows with the lowest (hash, key) are test.  The
    threshold hash is an exact order statistic (two scans, no global sort); only
    rows sharing that one hash value are ordered, a group as small as the hash
    collisions.  Keys are compared as text; keys must be unique.
    """
    if not exact:
        return df.withColumn("split", split_label(seed, F.col(key), test_size, test=test, train=train))
    hashed = df.withColumn("_h", key_hash(seed, F.col(key)))
    n = hashed.count()
    k = math.ceil(n * test_size)
    if k <= 0 or n == 0:
        return hashed.withColumn("split", F.lit(train)).drop("_h")
    if k >= n:
        return hashed.withColumn("split", F.lit(test)).drop("_h")
    p = (k - 1) / (n - 1) if n > 1 else 0.0
    threshold = int(round(exact_quantiles(hashed, ["_h"], [p])["_h"][0]))
    below = hashed.filter(F.col("_h") < threshold).count()
    room = k - below
    # Only rows on the threshold hash are ordered: the last key that still fits.
    cut = (hashed.filter(F.col("_h") == threshold).select(F.col(key).cast("string").alias("_k"))
           .orderBy("_k").limit(room).agg(F.max("_k").alias("cut")).first()["cut"])
    label = (F.when(F.col("_h") < threshold, F.lit(test))
             .when((F.col("_h") == threshold) & (F.col(key).cast("string") <= F.lit(cut)), F.lit(test))
             .otherwise(F.lit(train)))
    return hashed.withColumn("split", label).drop("_h")
