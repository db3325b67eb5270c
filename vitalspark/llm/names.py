"""Names of helper columns that can't clash with a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name = "_" + name
    return name
