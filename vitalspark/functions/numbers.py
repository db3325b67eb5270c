"""Numeric cleaning and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DECIMAL = r"^\d+(\.\d+)?$"

# Exact type for sums that are later rounded to whole numbers, so the order
# of summation cannot flip a half.
EXACT = "decimal(38,10)"


def export_number(col: Column, to: str = "double") -> Column:
    """A number exported as text: commas removed, then an unsigned decimal or NULL.

    ``2,150`` gives 2150 and ``1,204.50`` 1204.5; ``--``, ``n/a``, empty text,
    signs and exponents give NULL.
    """
    s = F.replace(col, F.lit(","), F.lit(""))
    return F.when(s.rlike(UNSIGNED_DECIMAL), s.try_cast(to))


def nan_to_null(col: Column) -> Column:
    """SQL NULL in place of NaN, so means and loads skip the value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def round_to_int(col: Column) -> Column:
    """Round half away from zero and make an int (a plain cast would truncate); NULL if it doesn't fit."""
    return F.round(col, 0).try_cast("int")


def exact(col: Column) -> Column:
    return col.cast(EXACT)
