"""Analyses of stored lab results for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions import labtext as lt
from vitalspark.functions.numbers import nan_to_null
from vitalspark.operators.analytics import _as_date

# Markers charted by default: test names whose lower case contains one of these.
TREND_MARKERS = ("tsh", "glucose", "chol", "ldl", "hdl", "a1c", "triglycer")

DASHBOARD_COLUMNS = ("subject_id", "test_date", "panel_name", "test_name", "result_value",
                     "result_text", "result_flag", "result_unit", "reference_range_text",
                     "reference_range_low", "reference_range_high", "is_abnormal", "notes",
                     "lab_name")


def lab_table_read(labs: DataFrame) -> DataFrame:
    """Stored lab results with the columns the dashboard uses, by test date."""
    return labs.select(*DASHBOARD_COLUMNS).orderBy("test_date", "subject_id", "test_name")


def labs_in_range(labs: DataFrame, start_date, end_date) -> DataFrame:
    return labs.where(F.col("test_date").between(_as_date(start_date), _as_date(end_date)))


def lab_panel_filter(labs: DataFrame, start_date, end_date, panels=()) -> DataFrame:
    """Results dated in range and, for a non-empty selection, in the chosen panels."""
    rows = labs_in_range(labs, start_date, end_date)
    if panels:
        rows = rows.where(F.col("panel_name").isin(*panels))
    return rows.drop("created_at")


def lab_profile(labs: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Per subject: results, abnormal results, exact distinct panels and tests."""
    return labs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.col("is_abnormal")).alias("abnormal"),
        F.count_distinct("panel_name").alias("panels"),
        F.count_distinct("test_name").alias("tests"))


def lab_summary(labs: DataFrame, start_date, end_date, keys=("subject_id",)) -> DataFrame:
    """Per subject and date range: tests, abnormal count and share, latest date."""
    return (labs_in_range(labs, start_date, end_date).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("is_abnormal")).alias("abnormal"),
                 F.max("test_date").alias("latest"))
            .select(*keys, "total", "abnormal",
                    (F.lit(100.0) * F.col("abnormal") / F.col("total")).alias("abnormal_pct"),
                    "latest"))


def lab_options(labs: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Sorted distinct panel and test names per subject, as filter choices.

    The sets hold distinct names only, bounded by the lab's test catalogue
    rather than by the number of results.
    """
    return labs.groupBy(*keys).agg(
        F.array_sort(F.collect_set("panel_name")).alias("panels"),
        F.array_sort(F.collect_set("test_name")).alias("tests"))


def tests_by_panel(labs: DataFrame, start_date, end_date, panels=(),
                   keys=("subject_id",)) -> DataFrame:
    return (lab_panel_filter(labs, start_date, end_date, panels)
            .groupBy(*keys, "panel_name").agg(F.count(F.lit(1)).alias("n")))


def default_trend_tests(labs: DataFrame, n_fallback: int = 3, keys=("subject_id",)) -> DataFrame:
    """Tests charted by default: common markers, else the first three names."""
    names = labs.where(F.col("test_name").isNotNull()).select(*keys, "test_name").distinct()
    marker = F.lit(False)
    for m in TREND_MARKERS:
        marker = marker | F.lower("test_name").contains(m)
    w_all = Window.partitionBy(*keys)
    w_name = Window.partitionBy(*keys).orderBy("test_name")
    ranked = names.select(*keys, "test_name", marker.alias("marker"),
                          F.max(marker.cast("int")).over(w_all).alias("any_marker"),
                          F.row_number().over(w_name).alias("rn"))
    keep = F.when(F.col("any_marker") == 1, F.col("marker")).otherwise(F.col("rn") <= n_fallback)
    return ranked.where(keep).select(*keys, "test_name")


def lab_trend_series(labs: DataFrame, start_date, end_date, tests=(),
                     keys=("subject_id",)) -> DataFrame:
    """Numeric results over time for the chosen tests (all when none chosen)."""
    rows = labs_in_range(labs, start_date, end_date).where(
        F.col("result_value").isNotNull() & ~F.isnan("result_value"))
    if tests:
        rows = rows.where(F.col("test_name").isin(*tests))
    return rows.select(*keys, "test_date", "test_name", F.col("result_value").alias("value"))


def latest_abnormal(labs: DataFrame, start_date, end_date, panels=(), n: int = 10,
                    keys=("subject_id",)) -> DataFrame:
    """Each subject's n most recent abnormal results (ties by test name)."""
    rows = lab_panel_filter(labs, start_date, end_date, panels).where(F.col("is_abnormal"))
    w = Window.partitionBy(*keys).orderBy(F.desc("test_date"), F.asc("test_name"),
                                          F.asc("panel_name"))
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*keys, "rank", "test_date", "panel_name", "test_name", "result_value",
                    "result_unit", "result_flag", "reference_range_text"))


def value_and_flag(labs: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Each stored result cell split into number, flag and text."""
    v = lt.value_and_flag(F.col("result_text"))
    return labs.select(*keys, "test_date", "test_name", v["value"].alias("value"),
                       v["flag"].alias("flag"), v["text"].alias("text"))


def lab_result_history(labs: DataFrame, keys=("subject_id",)) -> DataFrame:
    """Each stored result beside the same test's previous result for the subject.

    ``change`` is the value minus the previous value (NULL when either is not a
    number); ``flag_changed`` tells whether the H/L flag differs from the
    previous result's (a missing flag counts as none).  The first result of a
    test has no previous one.  The window runs over one subject's dates of one
    test, so it stays small however many subjects there are.
    """
    w = Window.partitionBy(*keys, "test_name").orderBy("test_date")
    value = F.when(~F.isnan("result_value"), F.col("result_value"))
    flag = F.coalesce(F.col("result_flag"), F.lit(""))
    rows = labs.where(F.col("test_name").isNotNull() & F.col("test_date").isNotNull()).select(
        *keys, "test_name", "test_date", value.alias("result_value"), flag.alias("flag"),
        F.lag("test_date").over(w).alias("previous_date"),
        F.lag(value).over(w).alias("previous_value"), F.lag(flag).over(w).alias("previous_flag"))
    return rows.select(
        *keys, "test_name", "test_date", "result_value", "previous_date", "previous_value",
        (F.col("result_value") - F.col("previous_value")).alias("change"),
        F.nullif(F.col("flag"), F.lit("")).alias("result_flag"),
        F.when(F.col("previous_date").isNotNull(), F.col("flag") != F.col("previous_flag"))
        .alias("flag_changed"))


def lab_flag_audit(labs: DataFrame) -> DataFrame:
    """Results whose abnormal mark contradicts their own reference range, with the first finding that applies.

    ``missed``: outside the range but not marked.  ``unfounded``: marked but inside.  ``wrong_side``: flagged high
    below the range, or low above it.  A value equal to a bound is inside, a missing bound
    sets no limit, and NaN counts as missing.
    """
    names = ("result_value", "reference_range_low", "reference_range_high")
    value, low, high = (nan_to_null(F.col(c)) for c in names)
    side = F.when(value < low, "below").when(value > high, "above").otherwise("inside")
    marked = F.coalesce("is_abnormal", F.lit(False))
    inside = F.col("side") == "inside"
    wrong = ((F.col("side") == "below") & (F.col("result_flag") == "H")) | ((F.col("side") == "above") & (F.col("result_flag") == "L"))
    finding = F.when(~inside & ~marked, "missed").when(inside & marked, "unfounded").when(wrong, "wrong_side")
    return (labs.where(value.isNotNull() & (low.isNotNull() | high.isNotNull())).withColumn("side", side).withColumn("finding", finding)
            .where("finding IS NOT NULL").select("subject_id", "test_date", "test_name", "finding", "side", names[0], "result_flag", *names[1:]))
