"""Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

PART_CHARS = 2_000_000


def parts(batch: pd.DataFrame, text_col: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of a batch in order, a few million characters at a time.

    A batch holds a fixed number of rows, whatever their texts' length.  What is made from a part is
    returned before the next one is looked at, so neither side holds the results of a whole batch.
    """
    part = (batch[text_col].str.len().fillna(0).cumsum() // PART_CHARS).to_numpy()
    for _, rows in batch.groupby(part, sort=False):
        yield rows
