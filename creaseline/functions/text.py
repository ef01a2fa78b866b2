"""Name cleaning for join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a player name: blank and single quote.
NAME_STRIP = " '"


def clean_name(col: Column | str) -> Column:
    """Strip surrounding blanks and single quotes; inner text and case are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(NAME_STRIP))


def empty_as_null(c: Column) -> Column:
    """Null for an empty string. (A plain CASE rather than ``nullif``, whose
    rewrite into a shared sub-expression keeps identical plans from reusing
    each other's exchanges.)"""
    return F.when(c != F.lit(""), c)


def clean_optional_name(col: Column | str) -> Column:
    """As :func:`clean_name`, but an empty result becomes null."""
    return empty_as_null(clean_name(col))
