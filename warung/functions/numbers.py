"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(c: Column, scale: int) -> Column:
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def _int_lit(v: int) -> Column:
    return F.lit(v).cast("decimal(38,0)")


def percent_ratio(num: Column, den: Column, num_scale: int, den_scale: int, places: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero to ``places`` decimals, exactly.

    Works on the unscaled integers of both decimals and an exact integer division,
    so no intermediate rounding can move a tie.  NULL when ``den`` is NULL or 0.
    """
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    shift = 2 + places + den_scale - num_scale
    x = n * _int_lit(10 ** shift) if shift >= 0 else n
    dd = d if shift >= 0 else d * _int_lit(10 ** (-shift))
    a = (F.abs(x) * 2 + F.abs(dd)).cast("decimal(38,0)")
    b = (F.abs(dd) * 2).cast("decimal(38,0)")
    quotient = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((x < 0) != (dd < 0), -quotient).otherwise(quotient)
    result = signed * F.lit(f"{10 ** -places:.{places}f}").cast(f"decimal({places + 1},{places})")
    return F.when(dd.isNull() | (dd == 0), F.lit(None)).otherwise(result).cast(f"decimal(38,{places})")


def percent_ratio_sql(num: str, den: str, num_scale: int, den_scale: int, places: int = 2) -> str:
    """The same exact rounding as DuckDB SQL text, for oracle queries."""
    shift = 2 + places + den_scale - num_scale
    n = f"CAST({num} * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST({den} * {10 ** den_scale} AS HUGEINT)"
    x = f"({n} * {10 ** shift})" if shift >= 0 else n
    dd = d if shift >= 0 else f"({d} * {10 ** (-shift)})"
    q = f"((abs({x}) * 2 + abs({dd})) // (abs({dd}) * 2))"
    signed = f"(CASE WHEN ({x} < 0) <> ({dd} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN {dd} IS NULL OR {dd} = 0 THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(38,{places})) END)")
