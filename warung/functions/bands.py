"""Band labels built from a list of (label, lower, lower-inclusive, upper) edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(c: Column, edges: list[tuple[str, float | None, bool, float | None]], otherwise: str | None) -> Column:
    """First band whose range holds the value; ``otherwise`` for the rest and NULL.

    An edge is ``(label, lo, lo_inclusive, hi)``: the band is ``lo < v <= hi``, or
    ``lo <= v <= hi`` when ``lo_inclusive``; a missing bound is open.
    """
    expr = None
    for label, lo, lo_inc, hi in edges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_inc else (c > lo))
        if hi is not None:
            cond = cond & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Transaction-count bands of the customer report: label, lower edge, lower inclusive, upper edge.
COUNT_BANDS = [
    ("1. 1", 1, True, 1),
    ("2. 2 - 3", 2, True, 3),
    ("3. 4 - 6", 4, True, 6),
    ("4. 7 - 10", 7, True, 10),
]
COUNT_BAND_OTHER = "5. > 10"

# Average-amount bands of the customer report.  The first band's label says
# 250.000 but its test stops at 200.000; the gap, values below 100.000 and NULL
# fall in the last band, as the published report does.
AMOUNT_BANDS = [
    ("1. 100.000 - 250.000", 100_000, True, 200_000),
    ("2. >250.000 - 500.000", 250_000, False, 500_000),
    ("3. >500.000 - 750.000", 500_000, False, 750_000),
    ("4. >750.000 - 1.000.000", 750_000, False, 1_000_000),
    ("5. >1.000.000 - 2.500.000", 1_000_000, False, 2_500_000),
    ("6. >2.500.000 - 5.000.000", 2_500_000, False, 5_000_000),
    ("7. >5.000.000 - 10.000.000", 5_000_000, False, 10_000_000),
]
AMOUNT_BAND_OTHER = "8. >10.000.000"


def amount_band(c: Column, contiguous: bool = False) -> Column:
    """Average-amount band label.

    ``contiguous=False`` keeps the published edges (see ``AMOUNT_BANDS``).
    ``contiguous=True`` lets the first band run up to its labelled 250.000 and
    gives NULL below 100.000 or for NULL, so every value lands in the band its
    label names.
    """
    if not contiguous:
        return band(c, AMOUNT_BANDS, AMOUNT_BAND_OTHER)
    edges = [(AMOUNT_BANDS[0][0], 100_000, True, 250_000), *AMOUNT_BANDS[1:],
             (AMOUNT_BAND_OTHER, 10_000_000, False, None)]
    return band(c, edges, None)


def count_band(c: Column) -> Column:
    """Transaction-count band label; zero, negative and NULL counts fall in the last band."""
    return band(c, COUNT_BANDS, COUNT_BAND_OTHER)
