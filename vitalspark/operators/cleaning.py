"""Cleaning of raw export rows: dates, numbers, missing markers, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.functions.numbers import export_number, nan_to_null
from vitalspark.schemas import BODY_DOUBLES

WORKOUT_NUMBERS = ("calories", "distance", "steps")


def export_rows(meal_log: DataFrame, workout_log: DataFrame,
                scale_readings: DataFrame) -> DataFrame:
    """All export rows as (subject_id, export_file, source, date_text, weight_lb)."""
    none = F.lit(None).cast("double")
    return (meal_log.select("subject_id", "export_file", F.lit("meals").alias("source"),
                            F.col("date").alias("date_text"), none.alias("weight_lb"))
            .unionByName(workout_log.select("subject_id", "export_file",
                                            F.lit("workouts").alias("source"),
                                            F.col("date").alias("date_text"),
                                            none.alias("weight_lb")))
            .unionByName(scale_readings.select("subject_id", "export_file",
                                               F.lit("scale").alias("source"),
                                               F.col("time_of_measurement").alias("date_text"),
                                               nan_to_null(F.col("weight_lb")).alias("weight_lb"))))


def parse_export_dates(meal_log: DataFrame, workout_log: DataFrame,
                       scale_readings: DataFrame) -> DataFrame:
    """Per export file: its source, row count and rows whose date text does not parse."""
    ts = parse_export_time(F.col("date_text"))
    return (export_rows(meal_log, workout_log, scale_readings)
            .groupBy("export_file", "source")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(ts.isNull()).alias("bad")))


def export_profile(meal_log: DataFrame, workout_log: DataFrame,
                   scale_readings: DataFrame) -> DataFrame:
    """Per export file: rows, rows with a good date, date range and weight range."""
    rows = export_rows(meal_log, workout_log, scale_readings) \
        .withColumn("ts", parse_export_time(F.col("date_text")))
    good = F.col("ts").isNotNull()
    weight = F.when(good & (F.col("source") == "scale"), F.col("weight_lb"))
    return (rows.groupBy("export_file", "source")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(good).alias("valid_rows"),
                 F.to_date(F.min("ts")).alias("first_date"),
                 F.to_date(F.max("ts")).alias("last_date"),
                 F.min(weight).alias("min_weight"), F.max(weight).alias("max_weight")))


def category_counts(meal_log: DataFrame, workout_log: DataFrame) -> DataFrame:
    """How often each meal name and activity type occurs per export file (exact text)."""
    meals = meal_log.where(parse_export_time(F.col("date")).isNotNull()) \
        .select("export_file", F.lit("meal").alias("kind"), F.col("meal").alias("value"))
    acts = workout_log.where(parse_export_time(F.col("date")).isNotNull()) \
        .select("export_file", F.lit("activity").alias("kind"),
                F.col("activity_type").alias("value"))
    return (meals.unionByName(acts).where(F.col("value").isNotNull())
            .groupBy("export_file", "kind", "value").agg(F.count(F.lit(1)).alias("n")))


def activity_numbers(workout_log: DataFrame) -> DataFrame:
    """Workout numbers exported as text turned into doubles (NULL when not a number)."""
    return workout_log.select("subject_id", "export_file",
                              *(export_number(F.col(c)).alias(c) for c in WORKOUT_NUMBERS))


def scale_nan_to_null(scale_readings: DataFrame) -> DataFrame:
    """Scale readings with every NaN measure replaced by NULL."""
    return scale_readings.select("subject_id", "export_file", "time_of_measurement",
                                 *(nan_to_null(F.col(c)).alias(c) for c in BODY_DOUBLES))
