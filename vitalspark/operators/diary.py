"""The meal diary over all exports: how its days changed, and where calories come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.functions.numbers import nan_to_null
from vitalspark.functions.text import strip

COUNTS = ("calories", "meal_count")
GRAMS = ("protein_g", "carbohydrates_g", "fat_g")


def diary_revisions(per_file: DataFrame, tolerance: float = 0.0005, keys=("subject_id",)) -> DataFrame:
    """The versions of each diary day, with the time from and until which each held.

    ``per_file`` has the daily sums of every export (``history.daily_per_file``).  Exports are taken in order of
    time, then path; one that holds a day with other values than the last that held it starts a version,
    grams being equal within ``tolerance``.  The last version has no end.  A window holds one
    row for each export of a subject's day.
    """
    order = Window.partitionBy(*keys, "date").orderBy("mtime", "export_file")
    before = lambda c: F.lag(c).over(order)
    same = F.lit(True)
    for c in COUNTS:
        same &= F.col(c).eqNullSafe(before(c))
    for c in GRAMS:
        same &= F.abs(F.col(c) - before(c)) <= tolerance
    starts = per_file.withColumn("_starts", ~F.coalesce(same, F.lit(False))).where("_starts")
    return starts.select(*keys, "date", F.row_number().over(order).alias("version"), F.col("export_file").alias("source_file"),
                         F.col("mtime").cast("timestamp_ntz").alias("valid_from"),
                         F.lead("mtime").over(order).cast("timestamp_ntz").alias("valid_to"), "calories", *GRAMS, "meal_count")


def calories_by_meal(files: DataFrame, meal_log: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Days, entries, calories and share of each meal over a subject's whole diary.

    A day's entries come from the newest of ``files`` (path, mtime) that holds it, as in the rebuilt history.
    Meals are told apart by name, whatever its case and outer white space; a missing or empty name is ``unnamed``.
    Raw rows are summed per file, day and meal before anything else.
    """
    meal = F.coalesce(F.nullif(F.lower(strip(F.col("meal"))), F.lit("")), F.lit("unnamed"))
    entries = (meal_log.select(*keys, "export_file", F.to_date(parse_export_time(F.col("date"))).alias("date"), meal.alias("meal"),
                               nan_to_null(F.col("calories")).alias("calories"))
               .where("date IS NOT NULL").groupBy(*keys, "export_file", "date", "meal")
               .agg(F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("calories"), F.lit(0.0)).alias("calories"))
               .join(files.select(*keys, F.col("path").alias("export_file"), "mtime"), [*keys, "export_file"]))
    newest = entries.groupBy(*keys, "date").agg(F.max(F.struct("mtime", "export_file"))["export_file"].alias("export_file"))
    meals = (entries.join(newest, [*keys, "date", "export_file"]).groupBy(*keys, "meal")
             .agg(F.count(F.lit(1)).alias("days"), F.sum("entries").alias("entries"), F.sum("calories").alias("calories")))
    total = F.sum("calories").over(Window.partitionBy(*keys))
    return meals.select("*", (F.col("calories") / F.col("days")).alias("per_day"), F.try_divide("calories", total).alias("share"))
