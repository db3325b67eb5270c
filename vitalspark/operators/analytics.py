"""The joined daily view and the dashboard's analyses over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.schemas import (BODY_MEASURES, DAILY_COLUMNS, NUTRIENTS,
                                NUTRITION_VIEW_NAMES)

NUTRITION_VIEW = tuple(NUTRITION_VIEW_NAMES.get(c, c) for c in ("calories", *NUTRIENTS, "meal_count"))
ACTIVITY_VIEW = ("calories_burned", "distance", "steps", "activity_count")
MEASURE_COLUMNS = (*NUTRITION_VIEW, *ACTIVITY_VIEW, *BODY_MEASURES)


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def net_calories_expr(intake: Column, burned: Column) -> Column:
    """Intake minus burned, a missing side counting as 0; never NULL."""
    return (F.coalesce(intake, F.lit(0)) - F.coalesce(burned, F.lit(0))).cast("int")


def daily_health(nutrition: DataFrame, activity: DataFrame, body: DataFrame,
                 keys=("subject_id",)) -> DataFrame:
    """One row per subject and date present in any of the three daily tables.

    Written as a union of the three tables followed by one grouped aggregate
    on (subject, date): each table fills only its own columns, so ``max`` per
    key returns that table's value.  This is one partial-aggregated shuffle
    where two full outer joins would need four, and a date filter above it is
    pushed through the aggregate and the union into all three scans.
    """
    n = nutrition.select(*keys, "date", *(F.col(c).alias(NUTRITION_VIEW_NAMES.get(c, c))
                                          for c in ("calories", *NUTRIENTS, "meal_count")))
    a = activity.select(*keys, "date", *ACTIVITY_VIEW)
    b = body.select(*keys, "date", *BODY_MEASURES)
    rows = n.unionByName(a, allowMissingColumns=True).unionByName(b, allowMissingColumns=True)
    daily = rows.groupBy(*keys, "date").agg(*(F.max(c).alias(c) for c in MEASURE_COLUMNS))
    daily = daily.withColumn("net_calories",
                             net_calories_expr(F.col("calories_intake"), F.col("calories_burned")))
    return daily.select(*keys, *DAILY_COLUMNS[1:])


def daily_in_range(daily: DataFrame, start_date, end_date) -> DataFrame:
    """Daily rows with start_date <= date <= end_date."""
    return daily.where(F.col("date").between(_as_date(start_date), _as_date(end_date)))


def preset_window_days(daily: DataFrame, preset, keys=("subject_id",)) -> DataFrame:
    """Each subject's daily rows inside its own preset window, with the bounds.

    The bounds come from a window over the subject's daily rows (one per
    day), so the rows are shuffled once by subject and every later per-subject
    step reuses that partitioning.
    """
    w = Window.partitionBy(*keys)
    end = F.max("date").over(w)
    start = F.min("date").over(w) if str(preset) == "all" else F.date_sub(end, int(preset))
    rows = daily.withColumn("end_date", end).withColumn("start_date", start)
    return rows.where(F.col("date").between(F.col("start_date"), F.col("end_date")))


def net_calories(nutrition: DataFrame, activity: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Intake minus burned per subject and day found in either table."""
    rows = (nutrition.select(*keys, "date", F.col("calories").alias("intake"))
            .unionByName(activity.select(*keys, "date", F.col("calories_burned").alias("burned")),
                         allowMissingColumns=True))
    return (rows.groupBy(*keys, "date").agg(F.max("intake").alias("intake"),
                                            F.max("burned").alias("burned"))
            .select(*keys, "date", net_calories_expr(F.col("intake"), F.col("burned"))
                    .alias("net_calories")))


def fat_mass_expr() -> Column:
    return F.col("weight_lb") * (F.col("body_fat_pct") / 100)


def fat_mass(body: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Fat mass in pounds beside muscle mass, for a stacked chart."""
    return body.select(*keys, "date", fat_mass_expr().alias("fat_mass_lb"), "muscle_mass_lb")


def bmi_band_expr(bmi: Column) -> Column:
    """Weight band with half-open cuts at 18.5, 25 and 30."""
    return (F.when(bmi < 18.5, "underweight").when(bmi < 25, "healthy")
            .when(bmi < 30, "overweight").when(bmi >= 30, "above_range"))


def bmi_band(body: DataFrame, keys=("subject_id",)) -> DataFrame:
    return body.select(*keys, "date", "bmi", bmi_band_expr(F.col("bmi")).alias("band"))


def calorie_unpivot(daily: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Intake, burned and net in long form; NULL values stay as rows."""
    return daily.unpivot([*keys, "date"], ["calories_intake", "calories_burned", "net_calories"],
                         "calorie_type", "calories")


# Measures drawn as date series on the dashboard.
CHARTED_METRICS = ("calories_intake", "calories_burned", "weight_lb", "body_fat_pct", "bmi",
                   "bmr_kcal", "steps", "distance")


def metric_series(daily: DataFrame, metrics=CHARTED_METRICS, keys=("subject_id",)) -> DataFrame:
    """(subject, date, metric, value) for each non-NULL charted value; gaps stay gaps."""
    wide = daily.select(*keys, "date", *(F.col(m).cast("double").alias(m) for m in metrics))
    return (wide.unpivot([*keys, "date"], list(metrics), "metric", "value")
            .where(F.col("value").isNotNull()))


def activity_vs_average(activity: DataFrame, start_date, end_date,
                        keys=("subject_id",)) -> DataFrame:
    """Each day's steps and distance beside the subject's mean over the period.

    The window is partitioned by subject over daily rows, which number at most
    one per day, so no partition outgrows a task.
    """
    w = Window.partitionBy(*keys)
    rows = activity.where(F.col("date").between(_as_date(start_date), _as_date(end_date)))
    return rows.select(*keys, "date", "steps", "distance",
                       F.avg("steps").over(w).alias("avg_steps"),
                       F.avg("distance").over(w).alias("avg_distance"))


# Headline averages: output name -> daily view column.
SUMMARY_METRICS = {
    "avg_intake": "calories_intake", "avg_protein": "protein", "avg_fat": "fat",
    "avg_carbs": "carbs", "avg_fiber": "fiber", "avg_sugar": "sugar",
    "avg_burned": "calories_burned", "avg_net": "net_calories", "avg_distance": "distance",
    "avg_steps": "steps", "avg_weight": "weight_lb", "avg_bmi": "bmi",
    "avg_body_fat": "body_fat_pct", "avg_muscle": "muscle_mass_lb",
}
# Averages shown as whole numbers; the others get one decimal.
WHOLE_NUMBER_METRICS = ("avg_intake", "avg_burned", "avg_net", "avg_steps")


def summary_metrics(daily: DataFrame, keys=("subject_id",)) -> DataFrame:
    """The fourteen NULL-skipping means per subject, in one aggregate."""
    return daily.groupBy(*keys).agg(*(F.avg(c).cast("double").alias(name)
                                      for name, c in SUMMARY_METRICS.items()))


def shown(value: Column, decimals: int) -> Column:
    """A mean as plain decimal text with fixed decimals, 'N/A' when missing.

    The mean is first snapped to 9 decimals, so the last-bit noise of a
    parallel sum cannot push a value across a rounding half; halves round
    away from zero, and a negative mean that rounds to zero shows as ``-0``.
    """
    snapped = F.round(value, 9)
    text = F.format_string(f"%.{decimals}f", F.round(snapped, decimals))
    # A negative mean that rounds to zero keeps its sign ("-0"), as printf does.
    signed = F.when((snapped < 0) & ~text.startswith("-"), F.concat(F.lit("-"), text)).otherwise(text)
    return F.when(value.isNull(), F.lit("N/A")).otherwise(signed)


def format_output(summary: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Display strings of the headline averages, one row per subject and metric."""
    cols = [shown(F.col(m), 0 if m in WHOLE_NUMBER_METRICS else 1).alias(m)
            for m in SUMMARY_METRICS]
    return summary.select(*keys, *cols).unpivot(list(keys), list(SUMMARY_METRICS), "metric",
                                                "shown")


def weight_change(daily: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Change from the previous weigh-in, paired with the later day's net calories.

    Apply the date range first: pairs are formed inside it.  The window runs
    over one subject's weigh-in days, at most one row per day.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    rows = daily.where(F.col("weight_lb").isNotNull()) \
        .select(*keys, "date", "net_calories", "weight_lb",
                F.lag("weight_lb").over(w).alias("previous"))
    return rows.where(F.col("previous").isNotNull()).select(
        *keys, "date", "net_calories", (F.col("weight_lb") - F.col("previous")).alias("weight_change"))


def pearson(sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from centred sums; NULL when either side has no variance.

    Clamped to [-1, 1] against rounding; greatest/least skip NULLs, so the
    clamp stays inside the defined case.
    """
    return F.when((sxx > 0) & (syy > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))


def _fit(pairs: DataFrame, keys, x: str, y: str, min_pairs: int) -> DataFrame:
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(ys, xs).alias("sxx"),
        F.regr_syy(ys, xs).alias("syy"), F.regr_sxy(ys, xs).alias("sxy"),
        F.avg(xs).alias("mx"), F.avg(ys).alias("my"),
        F.min(xs).alias("x_min"), F.max(xs).alias("x_max"))
    stats = stats.where(F.col("n") >= min_pairs)
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    r = pearson(sxx, syy, sxy)
    slope = F.when(sxx > 0, sxy / sxx)
    return stats.select(*keys, "n", "sxx", "syy", "sxy", "mx", "my", "x_min", "x_max",
                        r.alias("r"), slope.alias("slope"))


def weight_trend(pairs: DataFrame, keys=("subject_id",), min_pairs: int = 3) -> DataFrame:
    """Least squares of weight change on net calories, with fit quality and line ends.

    Undefined statistics are NULL rather than errors: all-equal x leaves the
    line undefined, all-equal y leaves r undefined.
    """
    fit = _fit(pairs, keys, "net_calories", "weight_change", min_pairs)
    slope = F.col("slope")
    intercept = F.col("my") - slope * F.col("mx")
    resid = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    std_err = F.when((F.col("sxx") > 0) & (F.col("n") > 2),
                     F.sqrt(resid / F.col("sxx") / (F.col("n") - 2)))
    return fit.select(*keys, "n", slope.alias("slope"), intercept.alias("intercept"),
                      (F.col("r") * F.col("r")).alias("r_squared"), std_err.alias("std_err"),
                      "x_min", "x_max",
                      (intercept + slope * F.col("x_min")).alias("y_at_min"),
                      (intercept + slope * F.col("x_max")).alias("y_at_max"))


def correlation_label(r: Column) -> Column:
    """'Strong'/'Moderate'/'Weak' plus 'positive'/'negative'; NULL when r is."""
    strength = F.when(F.abs(r) > 0.7, "Strong").when(F.abs(r) > 0.4, "Moderate").otherwise("Weak")
    direction = F.when(r > 0, "positive").otherwise("negative")
    return F.when(r.isNotNull(), F.concat_ws(" ", strength, direction))


def weight_correlation(pairs: DataFrame, keys=("subject_id",), min_pairs: int = 3) -> DataFrame:
    """Pearson r of net calories with weight change, and its plain-words label."""
    fit = _fit(pairs, keys, "net_calories", "weight_change", min_pairs)
    return fit.select(*keys, "n", "r", correlation_label(F.col("r")).alias("label"))


def with_fat_mass(daily: DataFrame) -> DataFrame:
    return daily.withColumn("fat_mass_lb", fat_mass_expr())


def daily_preview(daily: DataFrame, n: int = 10, keys=("subject_id",)) -> DataFrame:
    """The n earliest daily rows of each subject, with fat mass added.

    ``row_number() <= n`` lets Spark cut each partition to its top n before
    the shuffle (a window group limit), so even a long history moves little.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    return (with_fat_mass(daily).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def average_row(daily: DataFrame, subjects: DataFrame | None = None,
                keys=("subject_id",)) -> DataFrame:
    """Daily rows (date printed as ``day``) plus one AVERAGE row per subject.

    Every numeric column of the AVERAGE row is that column's NULL-skipping
    mean.  ``subjects`` (a DataFrame of keys) lists subjects that get an
    AVERAGE row, all NULL, even without rows; by default, those with rows.
    """
    rows = with_fat_mass(daily)
    numeric = [c for c in rows.columns if c not in (*keys, "date")]
    if subjects is not None:
        rows = rows.unionByName(subjects.select(*keys), allowMissingColumns=True)
    # One pass for both: a day is a group of one row, whose mean is its value.
    by = [F.col(k) for k in keys]
    grouped = (rows.groupingSets([[*by, F.col("date")], by], *by, F.col("date"))
               .agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in numeric), F.grouping("date").alias("_mean")))
    day = F.when(F.col("_mean") == 1, "AVERAGE").otherwise(F.date_format("date", "yyyy-MM-dd"))
    return grouped.select(*keys, day.alias("day"), *numeric).where("day IS NOT NULL")


def period_dashboard(daily: DataFrame, labs: DataFrame, preset,
                     keys=("subject_id",), min_pairs: int = 3) -> DataFrame:
    """Headline figures of each subject's preset period.

    Averages of the window's daily rows, lab tests and abnormal results dated
    inside the window, and the weight-versus-net-calories correlation there.
    The daily rows are shuffled once by subject: the period bounds, the
    previous weigh-in (the last non-NULL weight on an earlier day) and one
    grouped aggregate of means and centred sums all reuse that partitioning;
    only the lab rows are shuffled again, to meet the bounds.
    """
    rows = preset_window_days(daily, preset, keys)
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("weight_lb", ignorenulls=True).over(earlier)
    rows = rows.withColumn("weight_change", F.col("weight_lb") - previous)
    x, y = F.col("net_calories").cast("double"), F.col("weight_change")
    stats = rows.groupBy(*keys, "start_date", "end_date").agg(
        F.avg("calories_intake").alias("avg_intake"), F.avg("calories_burned").alias("avg_burned"),
        F.avg("net_calories").alias("avg_net"), F.avg("weight_lb").alias("avg_weight"),
        F.count("weight_change").alias("pairs"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    r = F.when(F.col("pairs") >= min_pairs, pearson(F.col("sxx"), F.col("syy"), F.col("sxy")))
    stats = stats.withColumn("r", r)
    bounds = stats.select(*keys, "start_date", "end_date")
    lab_counts = (labs.select(*keys, "test_date", "is_abnormal").join(bounds, list(keys))
                  .where(F.col("test_date").between(F.col("start_date"), F.col("end_date")))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("lab_tests"),
                                      F.count_if(F.col("is_abnormal")).alias("lab_abnormal")))
    out = stats.join(lab_counts, list(keys), "left")
    return out.select(*keys, "start_date", "end_date", "avg_intake", "avg_burned", "avg_net",
                      "avg_weight", F.coalesce("lab_tests", F.lit(0)).alias("lab_tests"),
                      F.coalesce("lab_abnormal", F.lit(0)).alias("lab_abnormal"), "r")
