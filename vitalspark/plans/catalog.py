"""The named queries: each reads a folder of tables and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
lazily and applies the operators with the defaults of ``plans.defaults``.
Queries that load tables write their merged result below the session's
shared work folder (``spark.checkpoint.dir``) and return what they report.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import analytics as an
from vitalspark.operators import cleaning, daily, diary, lab_analytics as la, lab_habits, labs, load_checks, loads, quality
from vitalspark.plans import defaults as d
from vitalspark.plans import export, history, inbox as inbox_loads, refresh, refresh_run
from vitalspark.schemas import (ACTIVITY_TABLE, ACTIVITY_TYPES, BODY_TABLE, BODY_TYPES,
                                NUTRITION_TABLE, NUTRITION_TYPES)
from vitalspark.session import run_folder
from vitalspark.sources import exports, inbox, reports, snapshots
from vitalspark.sources.store import write_months, write_table
from vitalspark.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _tag(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def output_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a query writes: a new folder for every call, below the shared work
    folder, so that the results of earlier calls stay readable."""
    tag = _tag(tables_dir)
    stamp = d.LOAD_TS.replace(" ", "T").replace(":", "")
    return run_folder(spark, "vitalspark", spark.sparkContext.applicationId, tag, name,
                      uuid.uuid4().hex, f"load_ts={stamp}")


def _daily(t: Tables) -> DataFrame:
    return an.daily_health(t.nutrition_store, t.activity_store, t.body_store)


def _in_range(t: Tables) -> DataFrame:
    return an.daily_in_range(_daily(t), d.START_DATE, d.END_DATE)


def _result_lines(t: Tables) -> DataFrame:
    return labs.result_lines(labs.panel_carry_forward(labs.report_lines(t.report_pages)))


# ---- exports and cleaning -------------------------------------------------

def latest_export_scan(spark, tables_dir):
    return exports.latest_export_scan(_t(spark, tables_dir).export_files)


def missing_columns(spark, tables_dir):
    return exports.missing_columns(_t(spark, tables_dir).export_files)


def standardize_columns(spark, tables_dir):
    return exports.standardize_columns(_t(spark, tables_dir).export_files)


def parse_export_dates(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cleaning.parse_export_dates(t.meal_log, t.workout_log, t.scale_readings)


def export_profile(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cleaning.export_profile(t.meal_log, t.workout_log, t.scale_readings)


def category_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cleaning.category_counts(t.meal_log, t.workout_log)


def activity_numbers(spark, tables_dir):
    return cleaning.activity_numbers(_t(spark, tables_dir).workout_log)


def nan_to_null(spark, tables_dir):
    return cleaning.scale_nan_to_null(_t(spark, tables_dir).scale_readings)


# ---- daily rollups --------------------------------------------------------

def nutrition_daily(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily.nutrition_daily(t.export_files, t.meal_log)


def activity_daily(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily.activity_daily(t.export_files, t.workout_log)


def activity_by_type(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily.activity_by_type(t.export_files, t.workout_log)


def body_latest_per_day(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily.body_latest_per_day(t.export_files, t.scale_readings)


def body_outliers(spark, tables_dir):
    return daily.body_outliers(body_latest_per_day(spark, tables_dir))


# ---- quality ----------------------------------------------------------------

def calorie_anomalies(spark, tables_dir):
    return quality.calorie_anomalies(_t(spark, tables_dir).nutrition_store)


def table_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.table_coverage(t.nutrition_store, t.activity_store, t.body_store)


def data_quality_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.data_quality_report(t.nutrition_store, t.activity_store, t.body_store)


# ---- loads ------------------------------------------------------------------

def conform_nutrition_schema(spark, tables_dir):
    return loads.conform_nutrition_schema(nutrition_daily(spark, tables_dir), d.LOAD_TS)


def evolve_nutrition_schema(spark, tables_dir):
    return loads.evolve_nutrition_schema(_t(spark, tables_dir).nutrition_store)


def _upsert(spark, tables_dir, name, store, batch, types):
    """The merged table: the months that the batch touches are written, the others stay where they lie."""
    folder = output_folder(spark, tables_dir, name)
    store, batch = loads.conform(store, types), write_table(batch, folder + "_batch", ("subject_id", "date"))
    changed = write_months(loads.changed_months(store, batch), folder, ("subject_id", "date"))
    return loads.with_changes(store, changed)


def _stamp():
    return {"created_at": F.lit(d.LOAD_TS).cast("timestamp_ntz")}


def upsert_nutrition_daily(spark, tables_dir):
    t = _t(spark, tables_dir)
    return _upsert(spark, tables_dir, "upsert_nutrition_daily",
                   loads.evolve_nutrition_schema(t.nutrition_store),
                   conform_nutrition_schema(spark, tables_dir), NUTRITION_TYPES)


def upsert_activity_daily(spark, tables_dir):
    t = _t(spark, tables_dir)
    batch = loads.conform(activity_daily(spark, tables_dir), ACTIVITY_TYPES, _stamp())
    return _upsert(spark, tables_dir, "upsert_activity_daily", t.activity_store, batch,
                   ACTIVITY_TYPES)


def upsert_body_daily(spark, tables_dir):
    t = _t(spark, tables_dir)
    batch = loads.conform(body_latest_per_day(spark, tables_dir), BODY_TYPES, _stamp())
    return _upsert(spark, tables_dir, "upsert_body_daily", t.body_store, batch, BODY_TYPES)


def upsert_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return (loads.upsert_counts(t.nutrition_store, nutrition_daily(spark, tables_dir),
                                NUTRITION_TABLE)
            .unionByName(loads.upsert_counts(t.activity_store, activity_daily(spark, tables_dir),
                                             ACTIVITY_TABLE))
            .unionByName(loads.upsert_counts(t.body_store, body_latest_per_day(spark, tables_dir),
                                             BODY_TABLE)))


def lab_constraint_rejects(spark, tables_dir):
    return loads.lab_constraint_rejects(_t(spark, tables_dir).lab_store)


def normalize_lab_results(spark, tables_dir):
    return loads.normalize_lab_results(_t(spark, tables_dir).lab_store)


def insert_new_labs(spark, tables_dir):
    t = _t(spark, tables_dir)
    return refresh.refresh_labs(t.report_pages, t.lab_store, d.LOAD_TS,
                                output_folder(spark, tables_dir, "insert_new_labs")).table


def refresh_nutrition(spark, tables_dir):
    t = _t(spark, tables_dir)
    return refresh.refresh_nutrition(t.export_files, t.meal_log, t.nutrition_store, d.LOAD_TS,
                                     output_folder(spark, tables_dir, NUTRITION_TABLE)).report


def refresh_activity(spark, tables_dir):
    t = _t(spark, tables_dir)
    return refresh.refresh_activity(t.export_files, t.workout_log, t.activity_store, d.LOAD_TS,
                                    output_folder(spark, tables_dir, ACTIVITY_TABLE)).report


def refresh_body(spark, tables_dir):
    t = _t(spark, tables_dir)
    return refresh.refresh_body(t.export_files, t.scale_readings, t.body_store, d.LOAD_TS,
                                output_folder(spark, tables_dir, BODY_TABLE)).report


def refresh_labs(spark, tables_dir):
    t = _t(spark, tables_dir)
    report = refresh.refresh_labs(t.report_pages, t.lab_store, d.LOAD_TS,
                                  output_folder(spark, tables_dir, "lab_results")).report
    refresh.require_results(report)
    return report


def _refresh(spark, tables_dir, run_id):
    """A new run, or with the ``run_id`` of an earlier one its continuation, also from another session."""
    return refresh_run.run_refresh(_t(spark, tables_dir), d.LOAD_TS, run_folder(spark, "vitalspark", "refresh-runs"),
                                   run_id or uuid.uuid4().hex)


def refresh_tables(spark, tables_dir, run_id=None):
    """Run the four loads and show what each did beside what its table now holds."""
    return refresh_run.refresh_summary(_refresh(spark, tables_dir, run_id))


def refresh_log(spark, tables_dir, run_id=None):
    """Run the four loads and say per subject and source what was loaded, or why nothing was."""
    return _refresh(spark, tables_dir, run_id).log


def refresh_preview(spark, tables_dir):
    return refresh_run.refresh_preview(_t(spark, tables_dir))


# ---- lab parsing --------------------------------------------------------------

def report_date(spark, tables_dir):
    return labs.report_date(_t(spark, tables_dir).report_pages)


def report_lines(spark, tables_dir):
    return labs.report_lines(_t(spark, tables_dir).report_pages)


def panel_carry_forward(spark, tables_dir):
    lines = labs.report_lines(_t(spark, tables_dir).report_pages)
    return labs.panel_carry_forward(lines).select(*labs.LINE_KEY, "panel_name")


def result_lines(spark, tables_dir):
    return _result_lines(_t(spark, tables_dir)).select(*labs.LINE_KEY, "test_info", "ref_info")


def numeric_results(spark, tables_dir):
    return labs.numeric_results(_result_lines(_t(spark, tables_dir))).select(
        *labs.LINE_KEY, "test_name", "result_value", "result_flag", "result_text")


def text_results(spark, tables_dir):
    return labs.text_results(_result_lines(_t(spark, tables_dir))).select(
        *labs.LINE_KEY, "test_name", "result_flag", "result_text")


def reference_ranges(spark, tables_dir):
    return labs.reference_ranges(_result_lines(_t(spark, tables_dir))).select(
        *labs.LINE_KEY, "reference_range_low", "reference_range_high")


def result_units(spark, tables_dir):
    return labs.result_units(_result_lines(_t(spark, tables_dir))).select(
        *labs.LINE_KEY, "result_unit")


def abnormal_flags(spark, tables_dir):
    r = _result_lines(_t(spark, tables_dir))
    parsed = labs.numeric_results(r).unionByName(labs.text_results(r))
    return labs.abnormal_flags(parsed).select(*labs.LINE_KEY, "test_name", "result_flag",
                                              "is_abnormal")


def parse_lab_reports(spark, tables_dir):
    return labs.parse_lab_reports(_t(spark, tables_dir).report_pages)


# ---- lab analytics --------------------------------------------------------------

def lab_table_read(spark, tables_dir):
    return la.lab_table_read(_t(spark, tables_dir).lab_store)


def lab_profile(spark, tables_dir):
    return la.lab_profile(_t(spark, tables_dir).lab_store)


def lab_summary(spark, tables_dir):
    return la.lab_summary(_t(spark, tables_dir).lab_store, d.START_DATE, d.END_DATE)


def lab_options(spark, tables_dir):
    return la.lab_options(_t(spark, tables_dir).lab_store)


def tests_by_panel(spark, tables_dir):
    return la.tests_by_panel(_t(spark, tables_dir).lab_store, d.START_DATE, d.END_DATE, d.PANELS)


def lab_panel_filter(spark, tables_dir):
    return la.lab_panel_filter(_t(spark, tables_dir).lab_store, d.START_DATE, d.END_DATE,
                               d.PANELS)


def default_trend_tests(spark, tables_dir):
    return la.default_trend_tests(_t(spark, tables_dir).lab_store)


def lab_trend_series(spark, tables_dir):
    return la.lab_trend_series(_t(spark, tables_dir).lab_store, d.START_DATE, d.END_DATE, d.TESTS)


def latest_abnormal(spark, tables_dir):
    return la.latest_abnormal(_t(spark, tables_dir).lab_store, d.START_DATE, d.END_DATE, d.PANELS)


def value_and_flag(spark, tables_dir):
    return la.value_and_flag(_t(spark, tables_dir).lab_store)


# ---- the daily view -------------------------------------------------------------

def daily_health(spark, tables_dir):
    return _daily(_t(spark, tables_dir))


def daily_in_range(spark, tables_dir):
    return _in_range(_t(spark, tables_dir))


def preset_window_days(spark, tables_dir):
    return an.preset_window_days(_daily(_t(spark, tables_dir)), d.PRESET)


def net_calories(spark, tables_dir):
    t = _t(spark, tables_dir)
    return an.net_calories(t.nutrition_store, t.activity_store)


def fat_mass(spark, tables_dir):
    return an.fat_mass(_t(spark, tables_dir).body_store)


def bmi_band(spark, tables_dir):
    return an.bmi_band(_t(spark, tables_dir).body_store)


def calorie_unpivot(spark, tables_dir):
    return an.calorie_unpivot(_daily(_t(spark, tables_dir)))


def metric_series(spark, tables_dir):
    return an.metric_series(_daily(_t(spark, tables_dir)))


def activity_vs_average(spark, tables_dir):
    return an.activity_vs_average(_t(spark, tables_dir).activity_store, d.START_DATE, d.END_DATE)


def summary_metrics(spark, tables_dir):
    return an.summary_metrics(_in_range(_t(spark, tables_dir)))


def format_output(spark, tables_dir):
    return an.format_output(summary_metrics(spark, tables_dir))


def weight_change(spark, tables_dir):
    return an.weight_change(_in_range(_t(spark, tables_dir)))


def weight_trend(spark, tables_dir):
    return an.weight_trend(weight_change(spark, tables_dir))


def weight_correlation(spark, tables_dir):
    return an.weight_correlation(weight_change(spark, tables_dir))


def daily_preview(spark, tables_dir):
    return an.daily_preview(_in_range(_t(spark, tables_dir)))


def average_row(spark, tables_dir):
    t = _t(spark, tables_dir)
    return an.average_row(_in_range(t), subjects=_daily(t).select("subject_id"))


def period_dashboard(spark, tables_dir):
    t = _t(spark, tables_dir)
    return an.period_dashboard(_daily(t), t.lab_store, d.PRESET)


# ---- files, snapshots, exports and history -----------------------------------

def report_pages_scan(spark, tables_dir):
    """Pages per listed report; fails when no report is usable."""
    t = _t(spark, tables_dir)
    scan = reports.report_pages_scan(t.export_files, t.report_pages)
    reports.require_usable(scan)
    return scan


def stage_snapshot(spark, tables_dir):
    """Snapshot each source's extract and transform stages; report rows per stage."""
    t = _t(spark, tables_dir)
    folder = run_folder(spark, "vitalspark", "snapshots", _tag(tables_dir))
    run_id = snapshots.new_run_id()
    out = []
    for name, rows, rollup, source in (
            ("meal_log", t.meal_log, daily.nutrition_daily_of, "meals"),
            ("workout_log", t.workout_log, daily.activity_daily_of, "workouts"),
            ("scale_readings", t.scale_readings, daily.body_latest_per_day_of, "scale")):
        extracted = snapshots.stage_snapshot(daily.rows_of_newest(rows, t.export_files, source),
                                             folder, run_id, "extract", name)
        transformed = snapshots.stage_snapshot(rollup(extracted), folder, run_id, "transform", name)
        for stage, df in (("extract", extracted), ("transform", transformed)):
            out.append(df.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(stage).alias("stage"), F.lit(name).alias("table"),
                               "subject_id", "rows"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def health_export(spark, tables_dir):
    """Write every subject's CSV download and return its written lines."""
    t = _t(spark, tables_dir)
    folder = output_folder(spark, tables_dir, "health_export")
    daily_rows = write_table(_daily(t), folder + "_daily", ("subject_id", "date"))
    people = daily_rows.select("subject_id").union(t.lab_store.select("subject_id"))
    lines = export.health_export_lines(daily_rows, t.lab_store, d.START_DATE, d.END_DATE,
                                       d.PANELS,
                                       subjects=people)
    lines = write_table(lines, folder + "_lines", ("subject_id", "section", "sort_key"))
    export.write_health_export(lines, folder, d.START_DATE, d.END_DATE)
    # From the table: a listing of the downloads, one folder each, takes as long as writing them.
    return lines.select(F.explode(F.split("line", "\r\n|\r|\n")).alias("value"), "subject_id")


def rebuild_nutrition_history(spark, tables_dir, run_id=None):
    """A new rebuild, or with the ``run_id`` of an earlier one its continuation, also from another session."""
    t = _t(spark, tables_dir)
    folder = run_folder(spark, "vitalspark", "nutrition-history", f"run_id={run_id or uuid.uuid4().hex}")
    return history.rebuild_nutrition_history(spark, t.export_files, t.meal_log, folder)


def diary_revisions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return diary.diary_revisions(history.daily_per_file(t.export_files, t.meal_log))


def calories_by_meal(spark, tables_dir):
    t = _t(spark, tables_dir)
    return diary.calories_by_meal(history.qualifying_meal_files(t.export_files), t.meal_log)


def lab_flag_audit(spark, tables_dir):
    return la.lab_flag_audit(_t(spark, tables_dir).lab_store)


def lab_result_history(spark, tables_dir):
    return la.lab_result_history(_t(spark, tables_dir).lab_store)


def daily_completeness(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.daily_completeness(t.nutrition_store, t.activity_store, t.body_store)


# ---- newly dropped files and what loads leave out ------------------------------

def export_file_listing(spark, tables_dir):
    return inbox.list_raw_files(_t(spark, tables_dir).raw_files)


def skipped_loads(spark, tables_dir):
    t = _t(spark, tables_dir)
    return load_checks.skipped_loads(t.export_files, t.meal_log, t.workout_log, t.scale_readings)


def lab_conflicts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return load_checks.lab_conflicts(labs.parse_lab_reports(t.report_pages), t.lab_store)


def lab_habit_correlation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return lab_habits.lab_habit_correlation(t.lab_store, _daily(t))


def lab_report_log(spark, tables_dir):
    """Results per raw report file; fails without any report or any result."""
    return inbox_loads.lab_report_log(_t(spark, tables_dir).raw_files,
                                      output_folder(spark, tables_dir, "lab_report_log"))


def load_export_folder(spark, tables_dir):
    """Load the inbox's CSV files into new daily tables and return the joined days."""
    t = _t(spark, tables_dir)
    days = inbox_loads.load_export_folder(t.raw_files, t.nutrition_store, t.activity_store, t.body_store, d.LOAD_TS,
                                          output_folder(spark, tables_dir, "export_folder"))
    return days.select("subject_id", "date", "calories_intake", "protein", "fat", "carbs", "fiber", "iron", "meal_count",
                       "calories_burned", "distance", "steps", "activity_count", "weight_lb", "bmi", "body_fat_pct",
                       "bmr_kcal", "net_calories")
