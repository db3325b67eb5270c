"""Run-stamped snapshots of a stage's rows between extract, transform and load."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vitalspark.sources.store import read_if_written, subfolders, write_table


def snapshot_path(folder: str, run_id: str, stage: str, name: str) -> str:
    return os.path.join(folder, f"run_id={run_id}", f"stage={stage}", name)


def stage_snapshot(df: DataFrame, folder: str, run_id: str, stage: str, name: str) -> DataFrame:
    """Write ``df`` as this run's snapshot of ``stage`` and read it back.

    The next stage starts from the written files, so its lineage is cut
    there and a rerun of the same run id replaces the snapshot whole.
    """
    return write_table(df, snapshot_path(folder, run_id, stage, name), sort_by=None)


def new_run_id() -> str:
    """The time in UTC, so that later runs sort after earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def latest_snapshot(spark: SparkSession, folder: str, stage: str, name: str) -> DataFrame | None:
    """The snapshot of a stage that the latest run finished, or None; runs that stopped while writing are passed over."""
    runs = sorted((at for at in subfolders(spark, folder) if at.startswith("run_id=")), reverse=True)
    paths = (snapshot_path(folder, run.removeprefix("run_id="), stage, name) for run in runs)
    return next((found for found in (read_if_written(spark, path) for path in paths) if found is not None), None)
