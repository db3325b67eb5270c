"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vitalspark.session import run_folder


def scratch_path(spark, name: str) -> str:
    """A new path below ``spark.checkpoint.dir`` that no other run uses."""
    return run_folder(spark, "vitalspark-llm", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The plan behind the result is a plain Parquet scan, so a lost executor costs a
    reread and not the work before it, and values such as generated row numbers
    can no longer change between uses.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
