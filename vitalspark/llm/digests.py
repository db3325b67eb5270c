"""Digests of long texts that lie in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_digests(parts: DataFrame, key: str, order: Column, part: Column, separator: str) -> DataFrame:
    """SHA-256 in hex of each key's parts, joined in order: (key, sha256).

    A digest is fed row by row, so what is joined is never held, however many parts a key has.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            done = []
            for at, text in zip(batch[key], batch["part"]):
                if total is not None and at == current:
                    total.update((separator + text).encode())
                    continue
                if total is not None:
                    done.append((current, total.hexdigest()))
                current, total = at, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if total is not None:
            yield pd.DataFrame([(current, total.hexdigest())], columns=[key, "sha256"])

    return (parts.select(key, order.alias("order"), part.alias("part"))
            .repartition(key).sortWithinPartitions(key, "order").select(key, "part")
            .mapInPandas(digest, f"{key} {parts.schema[key].dataType.simpleString()}, sha256 string"))
