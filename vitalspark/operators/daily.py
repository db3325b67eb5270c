"""Daily rollups of the newest export per subject: nutrition, activity, body.

Rows are summed per file and day first and the newest files picked from those sums.  While
the list of newest files is small enough to broadcast, Spark moves that pick below the sums,
so only their rows are read on; beyond that size, sums travel between machines, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.functions.numbers import EXACT, export_number, nan_to_null, round_to_int
from vitalspark.schemas import BODY_DOUBLES, BODY_INTS, NUTRIENTS
from vitalspark.sources.exports import latest_export_scan


def rows_of_newest(rows: DataFrame, export_files: DataFrame, source: str,
                   keys=("subject_id",)) -> DataFrame:
    """Rows, or sums per file, of each subject's newest export of ``source``.

    A semi join against the newest-file list: the list has one row per subject
    and source, so AQE broadcasts it when its measured size allows and
    otherwise runs a skew-split shuffle join.
    """
    return rows_of_files(rows, latest_export_scan(export_files, (source,), keys), keys)


def rows_of_files(rows: DataFrame, files: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Rows, or sums per file, of the listed ``files``."""
    return rows.join(files.select(*keys, F.col("path").alias("export_file")), [*keys, "export_file"], "left_semi")


def _sum0(col, to=None):
    total = F.sum(col)
    return F.coalesce(total, F.lit(0).cast(to or "double"))


def _dated(rows: DataFrame, date: Column, keep_bad: bool) -> DataFrame:
    rows = rows.withColumn("date", date)
    return rows if keep_bad else rows.where(F.col("date").isNotNull())


def _row_count(keep_bad: bool) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows")] if keep_bad else []


def nutrition_daily_of(meals: DataFrame, keys=("subject_id",), by=(), keep_bad: bool = False) -> DataFrame:
    """Meal rows summed per subject and day (plus any ``by`` columns).

    Calories are summed exactly and rounded half away from zero; every sum of
    only NULLs is 0; ``meal_count`` counts rows with a meal name.  Rows whose
    date does not parse are left out, unless ``keep_bad``: then they form one
    NULL-date group per subject and every group carries its row count in
    ``_rows``, so a load learns its bad dates from the same pass.
    """
    rows = _dated(meals, F.to_date(parse_export_time(F.col("date"))), keep_bad)
    return (rows.groupBy(*keys, *by, "date")
            .agg(round_to_int(_sum0(F.col("calories").cast(EXACT), EXACT)).alias("calories"),
                 *(_sum0(F.col(n)).alias(n) for n in NUTRIENTS),
                 F.count("meal").cast("int").alias("meal_count"), *_row_count(keep_bad)))


def nutrition_daily(export_files: DataFrame, meal_log: DataFrame,
                    keys=("subject_id",)) -> DataFrame:
    """Each subject's newest meal export summed per day."""
    per_file = nutrition_daily_of(meal_log, keys, by=("export_file",))
    return rows_of_newest(per_file, export_files, "meals", keys).drop("export_file")


def _workouts(workouts: DataFrame, keep_bad: bool = False) -> DataFrame:
    ts = parse_export_time(F.col("date"))
    rows = workouts.withColumn("ts", ts)
    rows = rows if keep_bad else rows.where(F.col("ts").isNotNull())
    return (rows.withColumn("date", F.to_date("ts"))
            .withColumn("calories", export_number(F.col("calories"), EXACT))
            .withColumn("steps", export_number(F.col("steps"), EXACT))
            .withColumn("distance", export_number(F.col("distance"))))


def activity_daily_of(workouts: DataFrame, keys=("subject_id",), grain: str = "day",
                      keep_bad: bool = False) -> DataFrame:
    """Workout rows summed per subject and calendar day.

    ``grain='day'`` adds up every workout of a day.  ``grain='timestamp'``
    groups by the full time and keeps only the day's last group, for callers
    that need the older exports' one-workout-per-day behaviour.
    """
    keep_bad = keep_bad and grain == "day"
    rows = _workouts(workouts, keep_bad)
    group = [*keys, "date"] if grain == "day" else [*keys, "date", "ts"]
    daily = (rows.groupBy(*group)
             .agg(_sum0(F.col("calories"), EXACT).alias("calories_burned"),
                  _sum0(F.col("distance")).alias("distance"),
                  _sum0(F.col("steps"), EXACT).alias("steps"),
                  F.count("activity_type").alias("activity_count"), *_row_count(keep_bad)))
    if grain != "day":
        last = F.max_by(F.struct("calories_burned", "distance", "steps", "activity_count"),
                        F.col("ts"))
        daily = daily.groupBy(*keys, "date").agg(last.alias("g")).select(*keys, "date", "g.*")
    return daily.select(*keys, "date", round_to_int(F.col("calories_burned")).alias("calories_burned"),
                        "distance", round_to_int(F.col("steps")).alias("steps"),
                        F.col("activity_count").cast("int").alias("activity_count"),
                        *(["_rows"] if keep_bad else []))


def activity_daily(export_files: DataFrame, workout_log: DataFrame, keys=("subject_id",),
                   grain: str = "day") -> DataFrame:
    """Each subject's newest workout export summed per calendar day."""
    per_file = activity_daily_of(workout_log, (*keys, "export_file"), grain)
    return rows_of_newest(per_file, export_files, "workouts", keys).drop("export_file")


def activity_by_type(export_files: DataFrame, workout_log: DataFrame,
                     keys=("subject_id",)) -> DataFrame:
    """Newest-export workouts summed per day and exact activity type, with timed rows."""
    per_file = (_workouts(workout_log).where(F.col("activity_type").isNotNull())
                .groupBy(*keys, "export_file", "date", "activity_type")
                .agg(_sum0(F.col("calories").cast("double")).alias("calories_burned"),
                     _sum0(F.col("distance")).alias("distance"),
                     _sum0(F.col("steps").cast("double")).alias("steps"),
                     F.count("time").alias("timed")))
    return rows_of_newest(per_file, export_files, "workouts", keys).drop("export_file")


def body_latest_per_day_of(readings: DataFrame, keys=("subject_id",),
                           order: str = "time", keep_bad: bool = False,
                           files: DataFrame | None = None) -> DataFrame:
    """One whole scale reading per subject and day, of the listed ``files`` if given: the last one taken.

    ``order='time'`` compares times of day; ``order='text'`` compares the raw
    text, as older tooling did.  Ties go to the greater weight, then body fat,
    then BMI (NULL lowest), then the remaining measures, so the pick is total.
    A grouped ``max_by`` aggregates partially before the shuffle; as its state is a
    struct, Spark sorts the rows of each task by key first.
    """
    ts = parse_export_time(F.col("time_of_measurement"))
    rows = readings.withColumn("ts", ts)
    rows = rows if keep_bad else rows.where(F.col("ts").isNotNull())
    by = list(keys) if files is None else [*keys, "export_file"]
    rows = rows.select(*by, F.to_date("ts").alias("date"), "ts", "time_of_measurement",
                       *(nan_to_null(F.col(c)).alias(c) for c in BODY_DOUBLES),
                       *(round_to_int(F.col(c)).alias(c) for c in BODY_INTS))
    first = ["ts" if order == "time" else "time_of_measurement",
             "weight_lb", "body_fat_pct", "bmi"]
    rest = [c for c in (*BODY_DOUBLES, *BODY_INTS) if c not in first]
    rank = F.struct(*first, *rest, "ts")
    pick = F.max_by(F.struct(*BODY_DOUBLES, *BODY_INTS), rank)
    last = rows.groupBy(*by, "date").agg(pick.alias("r"), *_row_count(keep_bad))
    # Spark moves the pick of files below this grouping only where nothing stands between the two.
    return ((last if files is None else rows_of_files(last, files, keys))
            .select(*keys, "date", "r.*", *(["_rows"] if keep_bad else [])))


def body_latest_per_day(export_files: DataFrame, scale_readings: DataFrame,
                        keys=("subject_id",), order: str = "time") -> DataFrame:
    """The last reading of each day from each subject's newest scale export."""
    return body_latest_per_day_of(scale_readings, keys, order,
                                  files=latest_export_scan(export_files, ("scale",), keys))


def body_outliers(body_daily: DataFrame, weight_bounds=(140.0, 300.0),
                  fat_bounds=(3.0, 25.0), keys=("subject_id",)) -> DataFrame:
    """Daily readings with weight or body fat outside inclusive bounds (warnings only)."""
    long = body_daily.select(*keys, "date", F.stack(
        F.lit(2), F.lit("weight_lb"), F.col("weight_lb"),
        F.lit("body_fat_pct"), F.col("body_fat_pct")).alias("metric", "value"))
    w_lo, w_hi = weight_bounds
    f_lo, f_hi = fat_bounds
    out_of_range = (((F.col("metric") == "weight_lb") & ~F.col("value").between(w_lo, w_hi))
                    | ((F.col("metric") == "body_fat_pct") & ~F.col("value").between(f_lo, f_hi)))
    return long.where(F.col("value").isNotNull() & out_of_range)
