"""Quality checks over the stored daily tables; they report and never fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.schemas import ACTIVITY_TABLE, BODY_TABLE, NUTRITION_TABLE

CALORIE_BOUNDS = (500, 5000)


def implausible_calories(calories, bounds=CALORIE_BOUNDS):
    low, high = bounds
    return (calories < low) | (calories > high)


def calorie_anomalies(nutrition: DataFrame, bounds=CALORIE_BOUNDS,
                      keys=("subject_id",)) -> DataFrame:
    """Days per subject with intake below or above the bounds (bounds are normal)."""
    return nutrition.groupBy(*keys).agg(
        F.count_if(implausible_calories(F.col("calories"), bounds)).alias("anomalies"))


def _coverage(df: DataFrame, name: str, keys, anomalies=None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")]
    aggs.append((F.count_if(anomalies) if anomalies is not None
                 else F.lit(None).cast("bigint")).alias("calorie_anomalies"))
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.lit(name).alias("table_name"), "days",
                                                "first_date", "last_date", "calorie_anomalies")


def data_quality_report(nutrition: DataFrame, activity: DataFrame, body: DataFrame,
                        bounds=CALORIE_BOUNDS, keys=("subject_id",)) -> DataFrame:
    """Per subject and stored daily table: days, first and last date, and for the
    nutrition table the implausible-calorie days.  Labs are not checked."""
    return (_coverage(nutrition, NUTRITION_TABLE, keys,
                      implausible_calories(F.col("calories"), bounds))
            .unionByName(_coverage(activity, ACTIVITY_TABLE, keys))
            .unionByName(_coverage(body, BODY_TABLE, keys)))


def table_coverage(nutrition: DataFrame, activity: DataFrame, body: DataFrame,
                   keys=("subject_id",)) -> DataFrame:
    """Days covered and first and last date of each stored daily table."""
    return data_quality_report(nutrition, activity, body, keys=keys).drop("calorie_anomalies")


def daily_completeness(nutrition: DataFrame, activity: DataFrame, body: DataFrame,
                       keys=("subject_id",)) -> DataFrame:
    """Per subject and calendar month with any daily row: days with a nutrition,
    activity or body row, days with any of them, and the month's length.

    Gaps in tracking show as months with few tracked days.  One union of the
    three tables' keys and one grouped aggregate; distinct counts keep copies
    of a row from counting twice.
    """
    def days(df, name):
        return df.select(*keys, "date", F.lit(name).alias("table_name"))

    rows = (days(nutrition, NUTRITION_TABLE).unionByName(days(activity, ACTIVITY_TABLE))
            .unionByName(days(body, BODY_TABLE))
            .withColumn("month", F.date_format("date", "yyyy-MM")))

    def tracked(name):
        return F.count_distinct(F.when(F.col("table_name") == name, F.col("date"))).alias(
            name.split("_")[0] + "_days")

    return (rows.groupBy(*keys, "month")
            .agg(tracked(NUTRITION_TABLE), tracked(ACTIVITY_TABLE), tracked(BODY_TABLE),
                 F.count_distinct("date").alias("any_days"), F.max("date").alias("_day"))
            .withColumn("days_in_month", F.dayofmonth(F.last_day("_day")).cast("bigint"))
            .drop("_day"))
