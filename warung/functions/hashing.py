"""Reproducible, partition-independent row assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int | str, key: Column, buckets: int = 10_000) -> Column:
    """Integer of the first 8 hex digits of md5('<seed>:<key>'), modulo ``buckets``.

    Depends only on the key, never on partitioning or row order, so a split is
    the same on every run and on every cluster size.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(buckets))


def split_label(seed: int | str, key: Column, test_size: float, test: str = "test",
                train: str = "train", buckets: int = 10_000) -> Column:
    """``test`` when the key's md5 bucket is below ``test_size * buckets``."""
    threshold = int(round(test_size * buckets))
    return F.when(md5_bucket(seed, key, buckets) < threshold, F.lit(test)).otherwise(F.lit(train))
