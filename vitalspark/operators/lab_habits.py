"""How lab results go with what subjects ate, burned and weighed before the draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import nan_to_null
from vitalspark.operators.analytics import correlation_label, pearson

MEASURES = ("calories_intake", "calories_burned", "net_calories", "weight_lb")


def lab_habit_correlation(labs: DataFrame, daily: DataFrame, days: int = 30, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of each test's results with the mean of each measure before the draw.

    The mean covers the subject's daily rows from ``days`` days before the test through its date.
    Days are put in bins of that length, of which a window meets two at most, so that the join
    never compares a draw with all of a subject's days.
    """
    results = labs.withColumn("y", nan_to_null(F.col("result_value"))).where(F.col("y").isNotNull())
    bin_of = lambda date: F.floor(F.unix_date(date) / (days + 1))
    first_day = F.date_sub("test_date", days)
    draws = (results.select("subject_id", "test_date").distinct()
             .withColumn("bin", F.explode(F.array_distinct(F.array(bin_of(first_day), bin_of(F.col("test_date")))))))
    measured = daily.select("subject_id", "date", bin_of(F.col("date")).alias("bin"),
                            *(nan_to_null(F.col(m).cast("double")).alias(m) for m in MEASURES))
    means = (draws.join(measured, ["subject_id", "bin"]).where(F.col("date").between(first_day, F.col("test_date")))
             .groupBy("subject_id", "test_date").agg(*(F.avg(m).alias(m) for m in MEASURES)))
    pairs = (results.select("subject_id", "test_date", "test_name", "y").join(means, ["subject_id", "test_date"])
             .select("test_name", "y", F.stack(F.lit(len(MEASURES)), *(c for m in MEASURES for c in (F.lit(m), F.col(m))))
                     .alias("measure", "x")).where(F.col("x").isNotNull()))
    sums = pairs.groupBy("test_name", "measure").agg(
        F.count("*").alias("n"), pearson(F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.regr_sxy("y", "x")).alias("r"))
    return sums.where(F.col("n") >= min_pairs).withColumn("label", correlation_label(F.col("r")))
