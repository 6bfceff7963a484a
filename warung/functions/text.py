"""String expressions used by contact enrichment and id validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regex_extract(c: Column, pattern: str, group: int = 1) -> Column:
    """First group of the first match, NULL when there is no match."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def first_char(c: Column) -> Column:
    """First character, NULL for NULL or empty text."""
    return F.nullif(F.substring(c, 1, 1), F.lit(""))


def word_initials(c: Column) -> Column:
    """First character of every white-space-separated word, joined (case kept)."""
    initials = F.array_join(F.regexp_extract_all(c, F.lit(r"(?U)(?<!\S)\S"), 0), "")
    return F.nullif(initials, F.lit(""))


def word_count(c: Column) -> Column:
    return F.regexp_count(c, F.lit(r"(?U)\S+"))


def strip_prefix(c: Column, prefix: str) -> Column:
    return F.regexp_replace(c, "^" + prefix, "")
