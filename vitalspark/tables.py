"""Lazy access to the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_times(df: DataFrame) -> DataFrame:
    """Read every timestamp as wall-clock time (timestamp_ntz); no zone applies."""
    cols = [F.col(f.name).cast("timestamp_ntz").alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(cols)


class Tables:
    """Reads ``<folder>/<name>.parquet`` on demand.

    Nothing is scanned until a plan runs, so Catalyst prunes columns and pushes
    filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def __call__(self, name: str) -> DataFrame:
        return normalize_times(self.spark.read.parquet(self.path(name)))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self(name)
