"""Date and time expressions.

Epoch conversions add an interval to a zone-less epoch literal, so the result is
the UTC wall clock whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: Column | str) -> Column:
    return F.year(_col(c))


def year_month(c: Column | str) -> Column:
    """Integer ``YYYYMM`` of a date or timestamp."""
    c = _col(c)
    return F.year(c) * 100 + F.month(c)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``; time of day is ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def year_diff(end: Column | str, start: Column | str) -> Column:
    """Difference of calendar-year numbers (not elapsed years)."""
    return F.year(_col(end)) - F.year(_col(start))


def from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds as a zone-less timestamp (UTC wall clock)."""
    return F.timestamp_add("SECOND", _col(c), F.expr(_EPOCH_NTZ))


def from_epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds as a zone-less timestamp, millisecond precision kept."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def utc_date_from_millis(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(from_epoch_millis(c))


def parse_day_month_year(c: Column | str, fmt: str = "d MMM yyyy") -> Column:
    """Lenient date parse; ``d`` accepts one- and two-digit days. Bad text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def week_ending_sunday(c: Column | str) -> Column:
    """The Sunday closing the Monday-to-Sunday week holding the date."""
    return F.next_day(F.date_sub(F.to_date(_col(c)), 1), "Sun")


def ordinal_week(c: Column | str) -> Column:
    """Seven-day blocks counted from 1 January: days 1-7 are week 1, 365-366 week 53."""
    return F.floor((F.dayofyear(_col(c)) - 1) / 7).cast("int") + 1


def iso_week(c: Column | str) -> Column:
    return F.weekofyear(_col(c))
