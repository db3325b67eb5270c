"""Loads of newly dropped raw files: vendor CSV exports and lab reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.dates import date_from_stem, file_stem
from vitalspark.functions.text import strip
from vitalspark.operators import analytics, labs, load_checks
from vitalspark.plans import refresh
from vitalspark.sources import exports, inbox
from vitalspark.sources.store import write_table


def lab_report_log(raw_files: DataFrame, folder: str) -> DataFrame:
    """Pages, results and abnormal results of each raw report file, written to ``folder``.

    An unreadable report is dropped whole and listed with zeros.  Fails when there is no report
    file, and when no report yields a result.
    """
    pages = write_table(inbox.report_file_pages(raw_files), os.path.join(folder, "pages"), ("file", "page_no"))
    files = pages.groupBy("file").agg(F.max("mtime").alias("mtime"), F.count("page_no").alias("parts"),
                                      F.count_if(strip(F.col("text")) != "").alias("pages"))
    results = (labs.parse_lab_reports(pages.where("page_no IS NOT NULL")).groupBy("file")
               .agg(F.count("*").alias("results"), F.count_if("is_abnormal").alias("abnormal")))
    named = date_from_stem(file_stem(F.col("file")))
    log = files.join(results, "file", "left").select(
        F.col("file").alias("path"), F.regexp_extract("file", inbox.IN_FOLDER, 1).cast("bigint").alias("subject_id"),
        F.coalesce(named, F.to_date("mtime")).alias("test_date"), (F.col("parts") > 0).alias("readable"), "pages",
        F.coalesce("results", F.lit(0)).alias("results"), F.coalesce("abnormal", F.lit(0)).alias("abnormal"))
    log = write_table(log, os.path.join(folder, "log"), ("path",))
    reports, found = log.agg(F.count("*"), F.sum("results")).first()
    if not reports:
        raise RuntimeError("no lab report file found")
    if not found:
        raise RuntimeError("no lab report yields a result")
    return log


def load_export_folder(raw_files: DataFrame, nutrition: DataFrame, activity: DataFrame, body: DataFrame,
                       load_ts, folder: str) -> DataFrame:
    """Load each subject's newest CSV file per source and return the joined days that result.

    Below ``folder`` it writes the three updated tables, each with a ``_report`` of inserted and
    updated days and bad dates, and ``unusable``, the files (or missing files) that don't load,
    with the reason.  The rows of a subject whose file is unusable stay as they are.
    """
    path = lambda name: os.path.join(folder, name)
    listing = write_table(inbox.list_raw_files(raw_files), path("listing"))
    newest = exports.latest_export_scan(listing)
    meals, workouts, scale = (write_table(inbox.csv_rows(raw_files, newest, source), path(f"{source}_rows"))
                              for source in exports.CSV_SOURCES)
    not_utf8 = (raw_files.where(~F.is_valid_utf8(F.col("content").cast("string")))
                .select("path", F.lit("not_utf8").alias("encoding")))
    unusable = load_checks.skipped_loads(listing, meals, workouts, scale).join(not_utf8, "path", "left")
    unusable = write_table(unusable.withColumn("reason", F.when(F.col("reason") == "no_valid_rows", F.coalesce("encoding", "reason"))
                                               .otherwise(F.col("reason"))).drop("encoding"), path("unusable"))
    usable = newest.join(unusable.select("path"), "path", "left_anti")
    loads = [refresh.refresh_nutrition(usable, meals, nutrition, load_ts, path("nutrition_daily")),
             refresh.refresh_activity(usable, workouts, activity, load_ts, path("activity_daily")),
             refresh.refresh_body(usable, scale, body, load_ts, path("body_composition"))]
    return analytics.daily_health(*(load.table for load in loads))
