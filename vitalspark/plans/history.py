"""Rebuild the daily nutrition table from every meal export, oldest file first.

Replaying all exports in file-time order through the daily upsert means: for
each subject and day, the row comes from the newest qualifying file that has
a parsable entry on that day, summed over that file's rows only.  That pick can be
made in any order, so all files are worked on at once:

1. one job sums the meal rows per file and day, then writes the list of the files
   it has done.  A rebuild that is started again sums only files not on a list:
   all of them if the job was stopped, new exports if it had ended;
2. one job takes each day's row from its newest file and writes the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.daily import nutrition_daily_of
from vitalspark.schemas import NUTRIENTS
from vitalspark.sources.exports import csv_candidates, header_ok
from vitalspark.sources.store import committed, read_if_written, subfolders, write_table

HISTORY_COLUMNS = ("subject_id", "date", "source_file", "calories", *NUTRIENTS, "meal_count")


def qualifying_meal_files(export_files: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Meal exports that a load would accept: ``.csv`` with all required columns."""
    return (csv_candidates(export_files, ("meals",))
            .where(header_ok(F.col("source"), F.col("header")))
            .select(*keys, "path", "mtime"))


def daily_per_file(export_files: DataFrame, meal_log: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Daily nutrition sums of every qualifying file, with the file's mtime."""
    return _sums_of(qualifying_meal_files(export_files, keys), meal_log, keys)


def _sums_of(files: DataFrame, meal_log: DataFrame, keys) -> DataFrame:
    return (nutrition_daily_of(meal_log, keys, by=("export_file",))
            .join(files.withColumnRenamed("path", "export_file"), [*keys, "export_file"]))


def newest_file_per_day(per_file: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Per subject and day, the row of the newest file (mtime, then path)."""
    value_cols = [c for c in per_file.columns if c not in (*keys, "date")]
    pick = F.max_by(F.struct(*value_cols), F.struct("mtime", "export_file"))
    return (per_file.groupBy(*keys, "date").agg(pick.alias("r"))
            .select(*keys, "date", "r.*").withColumnRenamed("export_file", "source_file"))


def rebuild_nutrition_history(spark: SparkSession, export_files: DataFrame, meal_log: DataFrame,
                              folder: str, keys=("subject_id",)) -> DataFrame:
    """Replay every qualifying meal export through the daily upsert; see module doc.

    ``folder`` holds the sums and lists of files by step, and the rebuilt tables;
    rerunning with the same folder resumes.
    """
    lists, sums = os.path.join(folder, "files"), os.path.join(folder, "daily_per_file")
    steps = [s for s in sorted(subfolders(spark, lists)) if committed(spark, os.path.join(lists, s))]
    files = qualifying_meal_files(export_files, keys)
    if steps:
        done = spark.read.parquet(*(os.path.join(lists, s) for s in steps))
        files = files.join(done, files.columns, "left_anti")
    if not steps or not files.isEmpty():
        step = f"step={len(steps):06d}"
        write_table(_sums_of(files, meal_log, keys), os.path.join(sums, step), (*keys, "date"))
        # Written last, as this list is what marks the files as done.
        write_table(files, os.path.join(lists, step), keys)
        steps.append(step)
    path = os.path.join(folder, f"table-{steps[-1]}")
    table = read_if_written(spark, path)
    if table is None:
        per_file = spark.read.parquet(*(os.path.join(sums, s) for s in steps))
        table = write_table(newest_file_per_day(per_file, keys), path, (*keys, "date"))
    return table.select(*HISTORY_COLUMNS)
