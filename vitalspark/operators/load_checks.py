"""What a load leaves out: exports that can't be loaded, and results that contradict stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.functions.numbers import nan_to_null
from vitalspark.operators.cleaning import export_rows
from vitalspark.sources.exports import CSV_SOURCES, latest_export_scan, missing_required


def skipped_loads(export_files: DataFrame, meal_log: DataFrame, workout_log: DataFrame,
                  scale_readings: DataFrame) -> DataFrame:
    """Each subject and source without a loadable newest export, with the first reason that applies.

    ``no_export``: no CSV file.  ``missing_columns``: its header lacks the columns in ``missing``.
    ``no_valid_rows``: none of its rows has a date that parses.
    """
    wanted = export_files.select("subject_id").distinct().select(
        "subject_id", F.explode(F.array(*map(F.lit, CSV_SOURCES))).alias("source"))
    dated = (export_rows(meal_log, workout_log, scale_readings)
             .where(parse_export_time(F.col("date_text")).isNotNull())
             .select("source", F.col("export_file").alias("path")).distinct().withColumn("dated", F.lit(True)))
    missing = missing_required(F.col("source"), F.coalesce("header", F.lit("")))
    reason = (F.when(F.col("path").isNull(), "no_export").when(F.size("lacks") > 0, "missing_columns")
              .when(F.col("dated").isNull(), "no_valid_rows"))
    return (wanted.join(latest_export_scan(export_files), ["subject_id", "source"], "left")
            .join(dated, ["source", "path"], "left").withColumn("lacks", missing).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("subject_id", "source", "reason", "path",
                    F.when(F.col("reason") == "missing_columns", F.col("lacks")).alias("missing")))


def lab_conflicts(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """Parsed results whose value, flag or (without values) text differs from the stored result.

    An insert-only load keeps the stored row and drops these.  Empty text and NaN count as NULL.
    """
    def side(rows: DataFrame, name: str) -> list:
        text = lambda c: F.nullif(rows[c], F.lit(""))
        return [nan_to_null(rows["result_value"]).alias(f"{name}_value"), text("result_flag").alias(f"{name}_flag"),
                text("result_text").alias(f"{name}_text")]

    key = ["subject_id", "test_date", "test_name"]
    both = (parsed.select("file", "page_no", "line_no", *key, *side(parsed, "new"))
            .join(store.select(*key, *side(store, "stored")), key))
    same = lambda what: F.col(f"new_{what}").eqNullSafe(F.col(f"stored_{what}"))
    no_values = F.col("new_value").isNull() & F.col("stored_value").isNull()
    return both.where(~same("value") | ~same("flag") | (no_values & ~same("text"))).select(
        "file", "page_no", "line_no", *key, "new_value", "stored_value", "new_flag", "stored_flag", "new_text", "stored_text")
