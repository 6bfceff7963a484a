"""Forests fitted and scored a few trees at a time, so that their size is not limited by one machine's memory."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warung.models import estimators
from warung.sources.files import write_table

#: Rows learnt from, summed over the trees that are held at once: a deep tree's nodes grow with its rows.
ROWS_AT_ONCE = 1_000_000


def forest_predictions(rows: DataFrame, fit_rows: DataFrame, keys: list[str], out: str, trees: int, seed: int,
                       rows_at_once: int = ROWS_AT_ONCE, **settings) -> DataFrame:
    """``keys`` and ``prediction`` of a two-class forest of ``trees`` trees for all ``rows``.

    Trees of a forest are learnt independently, and its prediction is the class with the
    larger sum of their votes.  So each group of trees is fitted with a seed of its own,
    its votes are written below ``out``, and the votes of all groups are added up.
    ``keys`` must identify a row; ``settings`` go to ``estimators.random_forest``.
    """
    at_once = max(1, min(trees, rows_at_once // max(1, fit_rows.count())))
    for first in range(0, trees, at_once):
        group = estimators.random_forest(min(at_once, trees - first), seed=seed + first, **settings).fit(fit_rows)
        votes = vector_to_array("rawPrediction")
        write_table(group.transform(rows).select(*keys, (votes[1] - votes[0]).alias("lead")), f"{out}/first_tree={first}")
    # Rounded, so that a tie does not depend on the order of the sum.
    lead = F.round(F.sum("lead"), 9)
    return rows.sparkSession.read.parquet(out).groupBy(*keys).agg((lead > 0).cast("double").alias("prediction"))
