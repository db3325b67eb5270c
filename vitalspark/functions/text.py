"""Small string helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: spaces, tabs, carriage returns and the
# other ASCII space characters.  ``trim`` alone would leave tabs.
_EDGE_SPACE = r"^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def count_of(col: Column, literal: str) -> Column:
    """Number of non-overlapping occurrences of ``literal`` in ``col``."""
    return F.floor((F.length(col) - F.length(F.replace(col, F.lit(literal), F.lit(""))))
                   / F.lit(len(literal))).cast("int")


def any_contains(col: Column, needles) -> Column:
    """True when ``col`` contains any of the plain substrings ``needles``."""
    out = F.lit(False)
    for needle in needles:
        out = out | col.contains(needle)
    return out
