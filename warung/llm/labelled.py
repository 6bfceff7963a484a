"""Bounded samples of labelled documents for training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_docs: int, max_chars: int, doc_id: str = "doc_id", text: str = "text") -> pa.Table:
    """About ``max_docs`` labelled texts, as columns ``text`` and ``label`` (0 or 1).

    Rows are chosen by a hash of their id, so a rerun gets the same ones.  Labels that
    are null, and labels of unknown or null ids, do not count; the smallest label of a
    repeated id does.  Texts over ``max_chars`` characters are not learnt from.
    Together both limits bound what the driver holds.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & usable)
             .groupBy(doc_id).agg(F.min(label).cast("int").alias("label")))
    share = min(1.0, max_docs / max(known.count(), 1))
    drawn = lambda c: F.pmod(F.xxhash64(F.col(c).cast("string"), F.lit(11)), 1 << 30) < int(share * (1 << 30))
    rows = (docs.where(drawn(doc_id) & (F.length(text) <= max_chars)).select(doc_id, text)
            .join(known.where(drawn(doc_id)), doc_id)
            .select(F.col(text).alias("text"), "label", F.xxhash64(doc_id, text).alias("order")))
    return rows.toArrow().sort_by("order").select(["text", "label"])
