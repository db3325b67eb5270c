"""The scheduled refresh as one resumable run of four loads.

A run has an id and a folder of its own.  Each load leaves its tables there, the changed months last,
so their commit marker says that the load is finished; a run that is started again with its id
reads what finished loads left and does only the others.  The stored tables are not written to.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import nan_to_null
from vitalspark.operators import daily, load_checks, loads, quality
from vitalspark.plans import refresh
from vitalspark.plans.refresh import LoadResult
from vitalspark.schemas import (ACTIVITY_TABLE, ACTIVITY_TYPES, BODY_TABLE, BODY_TYPES, LAB_TABLE, NUTRITION_TABLE,
                                NUTRITION_TYPES)
from vitalspark.sources.exports import latest_export_scan
from vitalspark.sources.store import committed, publish_months, read_if_written, write_table

# The stored table that each source feeds.
TABLE_OF = {"meals": NUTRITION_TABLE, "workouts": ACTIVITY_TABLE, "scale": BODY_TABLE, "lab_reports": LAB_TABLE}


@dataclass
class RefreshRun:
    """``log`` says per subject and source what was loaded, ``report`` describes the tables, ``loads`` has them by source."""
    log: DataFrame
    report: DataFrame
    loads: dict[str, LoadResult]


def _usable(tables, skipped: DataFrame) -> DataFrame:
    return latest_export_scan(tables.export_files).join(skipped.select("path"), "path", "left_anti")


def _written(spark, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    found = read_if_written(spark, path)
    return write_table(make(), path) if found is None else found


def _finished(spark, path: str, store: DataFrame) -> LoadResult | None:
    """What an earlier start of the run left of a load, if it finished it."""
    if not committed(spark, path):
        return None
    report = spark.read.parquet(path + "_report")
    levels = "month string, load string" if path.endswith(LAB_TABLE) else "month string"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.schema if f.name not in ("month", "load"))
    changed = spark.read.schema(f"{columns}, {levels}").parquet(path)
    if path.endswith(LAB_TABLE):
        stored = store.drop("month", "load")
        return LoadResult(report, stored.unionByName(changed.select(*stored.columns)), changed)
    return LoadResult(report, loads.with_changes(store, changed), changed)


def _log(export_files: DataFrame, report_pages: DataFrame, skipped: DataFrame, done: dict[str, LoadResult]) -> DataFrame:
    """One row per subject and source; counts only where something was loaded."""
    subjects = export_files.select("subject_id").distinct()
    counted = [(source, done[source].report.withColumnRenamed("bad_dates", "left_out")) for source in ("meals", "workouts", "scale")]
    counts = None
    for source, report in counted:
        rows = report.select("subject_id", F.lit(source).alias("source"), "inserted", "updated", "left_out")
        counts = counts.unionByName(rows) if counts else rows
    daily = (subjects.select("subject_id", F.explode(F.array(*(F.lit(s) for s, _ in counted))).alias("source"))
             .join(skipped.select("subject_id", "source", "reason"), ["subject_id", "source"], "left")
             .join(counts, ["subject_id", "source"], "left")
             .withColumn("status", F.coalesce("reason", F.lit("loaded"))))
    results = done["lab_reports"].report.select(
        "subject_id", "inserted", F.lit(0).cast("long").alias("updated"), (F.col("skipped") + F.col("rejected")).alias("left_out"))
    labs = (export_files.where("source = 'lab_reports'").select("subject_id").union(report_pages.select("subject_id")).distinct()
            .join(results, "subject_id", "left").withColumn("source", F.lit("lab_reports"))
            .withColumn("status", F.when(F.col("inserted").isNull(), "no_results").otherwise("loaded")))
    count = lambda name: F.when(F.col("status") == "loaded", F.coalesce(name, F.lit(0))).cast("long")
    return daily.unionByName(labs, allowMissingColumns=True).select(
        "subject_id", "source", "status", count("inserted").alias("inserted"), count("updated").alias("updated"),
        count("left_out").alias("skipped"))


def _quality(done: dict[str, LoadResult]) -> DataFrame:
    """Days, first and last date of every subject in each table, with its calorie anomalies."""
    report = quality.data_quality_report(*(done[s].table for s in ("meals", "workouts", "scale")))
    labs = done["lab_reports"].table.groupBy("subject_id").agg(
        F.count_distinct("test_date").alias("days"), F.min("test_date").alias("first_date"), F.max("test_date").alias("last_date"))
    return report.unionByName(labs.withColumn("table_name", F.lit(LAB_TABLE)), allowMissingColumns=True)


def run_refresh(tables, load_ts, folder: str, run_id: str) -> RefreshRun:
    """Load the newest exports and all lab reports into the four stored tables, or finish a run begun earlier.

    Below ``folder/run_id=<run_id>`` lie the changed months of each table with a ``_report``, the subjects and
    sources ``skipped`` with their reason, the ``log`` and the quality ``report``.  Exports that can't be
    loaded leave the subject's stored rows as they are.  Fails, once the log is written, if
    no lab report yields a result.  ``publish`` puts the changed months into lasting tables.
    """
    spark = tables.export_files.sparkSession
    at = lambda name: os.path.join(folder, f"run_id={run_id}", name)
    skipped = _written(spark, at("skipped"), lambda: load_checks.skipped_loads(
        tables.export_files, tables.meal_log, tables.workout_log, tables.scale_readings))
    usable = _usable(tables, skipped)
    nutrition = loads.evolve_nutrition_schema(tables.nutrition_store)
    sources = {
        "meals": (refresh.refresh_nutrition, tables.meal_log, refresh.stored_columns(nutrition, NUTRITION_TYPES)),
        "workouts": (refresh.refresh_activity, tables.workout_log, refresh.stored_columns(tables.activity_store, ACTIVITY_TYPES)),
        "scale": (refresh.refresh_body, tables.scale_readings, refresh.stored_columns(tables.body_store, BODY_TYPES))}

    def load(source: str) -> LoadResult:
        path = at(TABLE_OF[source])
        if source == "lab_reports":
            return _finished(spark, path, tables.lab_store) or refresh.refresh_labs(tables.report_pages, tables.lab_store, load_ts, path)
        run, rows, store = sources[source]
        return _finished(spark, path, store) or run(usable, rows, store, load_ts, path)

    # The loads write to folders of their own, so their jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=len(TABLE_OF)) as pool:
        done = dict(zip(TABLE_OF, pool.map(load, TABLE_OF)))
    log = _written(spark, at("log"), lambda: _log(tables.export_files, tables.report_pages, skipped, done))
    report = _written(spark, at("report"), lambda: _quality(done))
    refresh.require_results(done["lab_reports"].report)
    return RefreshRun(log, report, done)


def publish(run: RefreshRun, folder: str) -> None:
    """Put what a run changed into the lasting tables below ``folder``, which lie in months.

    Only changed months of the daily tables are replaced, and new lab results are added beside the stored
    ones.  It can be repeated: a month or load that is there already is replaced by itself.
    """
    for source, load in run.loads.items():
        publish_months(load.changed, os.path.join(folder, TABLE_OF[source]))


def refresh_summary(run: RefreshRun) -> DataFrame:
    """The log beside the tables' coverage: one row per subject and table."""
    table = F.create_map(*(F.lit(x) for pair in TABLE_OF.items() for x in pair))[F.col("source")]
    return (run.log.withColumn("table_name", table).drop("source")
            .join(run.report, ["subject_id", "table_name"], "full")
            .select("subject_id", "table_name", "status", "inserted", "updated", "skipped",
                    "days", "first_date", "last_date", "calorie_anomalies"))


def refresh_preview(tables, tolerance: float = 0.0005) -> DataFrame:
    """Every stored daily value that the next refresh would replace by a different one, old beside new.

    Values are compared as doubles, NaN as NULL; they differ if one of them is missing or
    they lie more than ``tolerance`` apart.  Days on one side only are not shown.
    """
    usable = _usable(tables, load_checks.skipped_loads(
        tables.export_files, tables.meal_log, tables.workout_log, tables.scale_readings))
    batches = (
        (NUTRITION_TABLE, NUTRITION_TYPES, daily.nutrition_daily(usable, tables.meal_log), loads.evolve_nutrition_schema(tables.nutrition_store)),
        (ACTIVITY_TABLE, ACTIVITY_TYPES, daily.activity_daily(usable, tables.workout_log), tables.activity_store),
        (BODY_TABLE, BODY_TYPES, daily.body_latest_per_day(usable, tables.scale_readings), tables.body_store))
    found = None
    for name, types, batch, store in batches:
        measures = [c for c in types if c not in ("subject_id", "date", "created_at")]
        value = lambda side, c: nan_to_null(F.col(f"{side}.{c}").cast("double"))
        both = loads.conform(batch, types).alias("new").join(loads.conform(store, types).alias("old"), ["subject_id", "date"])
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), value("old", c).alias("old_value"), value("new", c).alias("new_value"))
                                     for c in measures)))
        rows = both.select("subject_id", F.lit(name).alias("table_name"), "date", values.alias("v")).select("subject_id", "table_name", "date", "v.*")
        found = found.unionByName(rows) if found else rows
    apart = F.coalesce(F.abs(F.col("old_value") - F.col("new_value")) > tolerance,
                       F.col("old_value").isNotNull() | F.col("new_value").isNotNull())
    return found.where(apart)
