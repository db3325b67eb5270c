"""Small hand-worked cases for the daily rollups, loads, analytics and lab lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.operators import analytics as an
from vitalspark.operators import cleaning, daily, labs, loads, quality
from vitalspark.schemas import NUTRIENTS

D = dt.date


def meals(spark, rows):
    """rows: (subject_id, export_file, date, meal, calories, iron)."""
    df = spark.createDataFrame(rows, "subject_id bigint, export_file string, date string, "
                                     "meal string, calories double, iron double")
    for n in NUTRIENTS:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("double"))
    return df


def test_nutrition_day_rounds_exact_sum_and_counts_named_meals(spark):
    rows = [(1, "f", "2026-01-05", "Lunch", 400.25, None), (1, "f", "2026-01-05", "Lunch", 600.25, None),
            (1, "f", "2026-01-05", None, 100.0, None)]
    out = daily.nutrition_daily_of(meals(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["calories"] == 1101 and out[0]["meal_count"] == 2 and out[0]["iron"] == 0.0


def test_bad_dates_are_counted_and_dropped(spark):
    rows = [(1, "f", "2026-01-05", "Lunch", 1.0, None), (1, "f", "junk", "Lunch", 1.0, None),
            (1, "f", "2026-02-30", "Lunch", 1.0, None)]
    m = meals(spark, rows)
    w = spark.createDataFrame([], "subject_id bigint, export_file string, date string")
    s = spark.createDataFrame([], "subject_id bigint, export_file string, "
                                  "time_of_measurement string, weight_lb double")
    report = cleaning.parse_export_dates(m, w, s).collect()
    assert [(r["rows"], r["bad"]) for r in report] == [(3, 2)]
    assert daily.nutrition_daily_of(m).count() == 1


@pytest.mark.parametrize("text, expected", [
    ("2025-01-05", dt.datetime(2025, 1, 5)), ("1/5/2025", dt.datetime(2025, 1, 5)),
    ("2025-01-05 23:59:59", dt.datetime(2025, 1, 5, 23, 59, 59)),
    ("August 3, 2025 5:02:31 AM", dt.datetime(2025, 8, 3, 5, 2, 31)),
    ("August 3, 2025 12:02:31 AM", dt.datetime(2025, 8, 3, 0, 2, 31)),
    ("August 3, 2025 12:02:31 PM", dt.datetime(2025, 8, 3, 12, 2, 31)),
    (" 2025-01-05\t", dt.datetime(2025, 1, 5)), ("2025-1-5", None), ("2/30/2026", None),
    ("2025-01-05 24:00:00", None), ("August 3, 2025 13:02:31 PM", None), ("Invalid date", None),
    ("", None), (None, None), ("--", None)])
def test_export_time_forms(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_export_time(F.col("s"))).first()[0]
    assert got == expected


def test_activity_numbers(spark):
    w = spark.createDataFrame([(1, "f", v, v, v) for v in ["2,150", "--", "", "3.1", "abc", None, "1,204.50", "n/a"]],
                              "subject_id bigint, export_file string, calories string, distance string, steps string")
    got = [r["calories"] for r in cleaning.activity_numbers(w).collect()]
    assert got == [2150.0, None, None, 3.1, None, None, 1204.5, None]


def workouts(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, export_file string, activity_type string, "
                                       "date string, distance string, calories string, time string, steps string")


def test_activity_day_adds_up_all_workouts(spark):
    w = workouts(spark, [(1, "f", "Run", "2026-01-05 07:00:00", "1.5", "300", "00:30:00", "2,000"),
                         (1, "f", "Walk", "2026-01-05 18:00:00", "0.5", "200", None, "--")])
    day = daily.activity_daily_of(w).first()
    assert (day["calories_burned"], day["activity_count"], day["steps"]) == (500, 2, 2000)
    last = daily.activity_daily_of(w, grain="timestamp").first()
    assert (last["calories_burned"], last["activity_count"]) == (200, 1)


def scale(spark, rows):
    """rows: (time_of_measurement, weight_lb, body_fat_pct)."""
    return spark.createDataFrame(
        [(1, "f", t, w, bf, 20.0) + (None,) * 8 + (1500, 40) for t, w, bf in rows],
        "subject_id bigint, export_file string, time_of_measurement string, weight_lb double, "
        "body_fat_pct double, bmi double, fat_free_body_weight_lb double, subcutaneous_fat_pct double, "
        "visceral_fat double, body_water_pct double, skeletal_muscle_pct double, muscle_mass_lb double, "
        "bone_mass_lb double, protein_pct double, bmr_kcal int, metabolic_age int")


def test_latest_reading_compares_times_not_text(spark):
    r = scale(spark, [("January 31, 2026 9:00:00 AM", 180.0, 20.0),
                      ("January 31, 2026 10:15:00 AM", 181.0, 20.0),
                      ("January 31, 2026 8:00:00 PM", 182.0, 20.0)])
    assert daily.body_latest_per_day_of(r).first()["weight_lb"] == 182.0
    assert daily.body_latest_per_day_of(r, order="text").first()["weight_lb"] == 180.0


def test_latest_reading_ties_go_to_greater_weight_and_nan_is_null(spark):
    r = scale(spark, [("January 31, 2026 9:00:00 AM", float("nan"), 20.0),
                      ("January 31, 2026 9:00:00 AM", 150.0, 20.0)])
    assert daily.body_latest_per_day_of(r).first()["weight_lb"] == 150.0


def test_body_outliers_only_warn(spark):
    body = spark.createDataFrame([(1, D(2026, 1, i + 1), w, 10.0) for i, w in
                                  enumerate([139.9, 140.0, 300.0, 300.1, None])],
                                 "subject_id bigint, date date, weight_lb double, body_fat_pct double")
    got = sorted(r["value"] for r in daily.body_outliers(body).collect())
    assert got == [139.9, 300.1]


def test_calorie_anomalies_bounds_are_normal(spark):
    n = spark.createDataFrame([(1, D(2026, 1, i + 1), c) for i, c in enumerate([499, 500, 5000, 5001, None])],
                              "subject_id bigint, date date, calories int")
    assert quality.calorie_anomalies(n).first()["anomalies"] == 2


def stores(spark):
    n = spark.createDataFrame([(1, D(2026, 1, 1), 2000)], "subject_id bigint, date date, calories int")
    for c in ("protein_g", "fat_g", "carbohydrates_g", *NUTRIENTS, "meal_count"):
        if c not in n.columns:
            n = n.withColumn(c, F.lit(None).cast("double" if c != "meal_count" else "int"))
    a = spark.createDataFrame([(1, D(2026, 1, 1), 300, 1.0, 100, 1), (1, D(2026, 1, 2), 250, 1.0, 100, 1)],
                              "subject_id bigint, date date, calories_burned int, distance double, steps int, activity_count int")
    b = scale(spark, [("x", 180.0, 20.0)]).drop("export_file", "time_of_measurement") \
        .withColumn("date", F.lit(D(2026, 1, 3)))
    return n, a, b


def test_net_calories_treat_missing_sides_as_zero(spark):
    n, a, b = stores(spark)
    got = {r["date"]: r["net_calories"] for r in an.daily_health(n, a, b).collect()}
    assert got == {D(2026, 1, 1): 1700, D(2026, 1, 2): -250, D(2026, 1, 3): 0}


def test_last_seven_days_span_eight_dates(spark):
    rows = spark.createDataFrame([(1, D(2026, 1, d), 0, 1.0) for d in range(1, 32)],
                                 "subject_id bigint, date date, net_calories int, weight_lb double")
    got = an.preset_window_days(rows, 7).collect()
    assert len(got) == 8 and min(r["date"] for r in got) == D(2026, 1, 24)
    assert an.preset_window_days(rows, "all").count() == 31


def weigh_ins(spark, nets):
    return spark.createDataFrame([(1, D(2026, 1, i + 1), w, n) for i, (w, n) in
                                  enumerate(zip([180.0, 181.0, 183.0, 186.0], nets))],
                                 "subject_id bigint, date date, weight_lb double, net_calories int")


def test_weight_trend_and_correlation(spark):
    pairs = an.weight_change(weigh_ins(spark, [0, 100, 200, 300]))
    assert sorted(r["weight_change"] for r in pairs.collect()) == [1.0, 2.0, 3.0]
    fit = an.weight_trend(pairs).first()
    assert fit["slope"] == pytest.approx(0.01) and fit["intercept"] == pytest.approx(0.0, abs=1e-12)
    assert fit["r_squared"] == pytest.approx(1.0)
    corr = an.weight_correlation(pairs).first()
    assert corr["r"] == pytest.approx(1.0) and corr["label"] == "Strong positive"


def test_constant_net_calories_leave_statistics_undefined(spark):
    pairs = an.weight_change(weigh_ins(spark, [0, 0, 0, 0]))
    fit = an.weight_trend(pairs).first()
    assert fit["slope"] is None and fit["r_squared"] is None
    corr = an.weight_correlation(pairs).first()
    assert corr["r"] is None and corr["label"] is None


def test_upsert_replaces_whole_rows_and_counts(spark):
    store = spark.createDataFrame([(1, D(2026, 1, 1), 1), (1, D(2026, 1, 2), 2)],
                                  "subject_id bigint, date date, calories int")
    batch = spark.createDataFrame([(1, D(2026, 1, 2), None), (1, D(2026, 1, 3), 3)],
                                  "subject_id bigint, date date, calories int")
    merged = {r["date"]: r["calories"] for r in loads.upsert(store, batch).collect()}
    assert merged == {D(2026, 1, 1): 1, D(2026, 1, 2): None, D(2026, 1, 3): 3}
    c = loads.upsert_counts(store, batch, "t").first()
    assert (c["inserted"], c["updated"]) == (1, 1)


def lab_batch(spark, rows):
    """rows: (panel_name, test_name, line_no); one subject and date."""
    from vitalspark.schemas import LAB_TYPES
    df = spark.createDataFrame([(1, D(2026, 1, 10), p, t, "f", 1, ln) for p, t, ln in rows],
                               "subject_id bigint, test_date date, panel_name string, test_name string, "
                               "file string, page_no int, line_no int")
    return loads.conform(df, LAB_TYPES, {"lab_name": F.lit("Lab"), "created_at": F.lit(dt.datetime(2026, 3, 1))},
                         keep=("file", "page_no", "line_no"))


def test_insert_only_lab_load_keeps_first_and_stored_rows(spark):
    from vitalspark.schemas import LAB_TYPES
    empty = spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in LAB_TYPES.items()))
    batch = lab_batch(spark, [("BLOOD", "GLUCOSE", 1), ("URINE", "GLUCOSE", 2)])
    merged, counts = loads.insert_new_labs(empty, batch)
    assert [r["panel_name"] for r in merged.collect()] == ["BLOOD"]
    assert (counts.first()["inserted"], counts.first()["skipped"]) == (1, 1)
    again, counts2 = loads.insert_new_labs(merged, batch)
    assert again.count() == 1
    assert (counts2.first()["inserted"], counts2.first()["skipped"]) == (0, 2)


def test_constraint_rejects_let_a_later_valid_row_load(spark):
    from vitalspark.schemas import LAB_TYPES
    empty = spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in LAB_TYPES.items()))
    batch = lab_batch(spark, [("P" * 256, "GLUCOSE", 1), ("BLOOD", "GLUCOSE", 2)])
    merged, counts = loads.insert_new_labs(empty, batch)
    assert [r["panel_name"] for r in merged.collect()] == ["BLOOD"]
    assert counts.first()["rejected"] == 1
    reasons = loads.lab_constraint_rejects(batch.drop("file", "page_no", "line_no")).collect()
    assert [r["reason"] for r in reasons] == ["length:panel_name"]


def test_average_row_skips_nulls_and_exists_without_rows(spark):
    n, a, b = stores(spark)
    daily_rows = an.daily_health(n, a, b)
    rows = daily_rows.withColumn("calories_intake", F.when(F.col("date") == D(2026, 1, 1), 1000)
                                 .when(F.col("date") == D(2026, 1, 3), 2000))
    avg = [r for r in an.average_row(rows).collect() if r["day"] == "AVERAGE"]
    assert avg[0]["calories_intake"] == 1500.0
    subjects = spark.createDataFrame([(1,), (2,)], "subject_id bigint")
    out = an.average_row(an.daily_in_range(rows, "2030-01-01", "2030-12-31"), subjects).collect()
    assert sorted(r["subject_id"] for r in out) == [1, 2]
    assert all(r["day"] == "AVERAGE" and r["calories_intake"] is None for r in out)


@pytest.mark.parametrize("name, expected", [
    ("labreport_1_10_2026.pdf", D(2026, 1, 10)), ("r_3_4_49.pdf", D(2049, 3, 4)),
    ("r_3_4_50.pdf", D(1950, 3, 4)), ("r_2_30_2026.pdf", None), ("report.pdf", None),
    ("Lab_8_10_2025_copy_0a3c5b.pdf", D(2025, 8, 10)), ("r_1_2_2025 (1).pdf", None)])
def test_report_date_from_name_else_mtime(spark, name, expected):
    pages = spark.createDataFrame([(f"/r/subject_id=1/{name}", 1, dt.datetime(2026, 2, 1, 8), 1, "x")],
                                  "file string, subject_id bigint, mtime timestamp_ntz, page_no int, text string")
    got = labs.report_date(pages).first()
    assert got["test_date"] == (expected or D(2026, 2, 1))
    assert got["from_name"] == (expected is not None)


GOLDEN_LINES = [
    ("GLUCOSE 105 H Reference Range: 65-99 mg/dL", "GLUCOSE", 105.0, "105.0 H", "H", 65.0, 99.0, "mg/dL"),
    ("HDL CHOLESTEROL 38 L Reference Range: > OR = 40 mg/dL", "HDL CHOLESTEROL", 38.0, "38.0 L", "L", 40.0, None, "mg/dL"),
    ("TRIGLYCERIDES 180 Reference Range: <150 mg/dL", "TRIGLYCERIDES", 180.0, "180.0", None, None, 150.0, "mg/dL"),
    ("COLOR YELLOW Reference Range: YELLOW", "COLOR", None, "YELLOW", None, None, None, None),
    ("WBC NONE SEEN Reference Range: < OR = 5 /HPF", "WBC NONE", None, "SEEN", None, None, None, None),
    ("APPEARANCE NORMAL Reference Range: CLEAR", "APPEARANCE NORMA", None, None, "L", None, None, None),
    ("NEUTROPHILS 1,200 Reference Range: 1500-7800 cells/uL", "NEUTROPHILS 1,", 200.0, "200.0", None, 1500.0, 7800.0, "cells/uL"),
    ("ALT 30 Reference Range: 9-46 IU/L", "ALT", 30.0, "30.0", None, 9.0, 46.0, "U/L"),
]
NO_RESULT_LINES = ["INSULIN 7.2 Reference Range: <18.4 uIU/mL", "ZINC", "PH 6.0 Reference Range: 5.0-8.0",
                   "Comment see below Reference Range: none", "AST 20 Reference Range: 10-40 Reference Range: 10-35",
                   "Analyte Value Reference Range Lab"]


def pages_of(spark, lines):
    # Report text made up for the test.
    text = "\n".join(["LIPID PANEL, STANDARD", *lines])
    return spark.createDataFrame([("/r/subject_id=1/labreport_1_10_2026.pdf", 1, dt.datetime(2026, 1, 11), 1, text)],
                                 "file string, subject_id bigint, mtime timestamp_ntz, page_no int, text string")


def test_golden_lab_lines(spark):
    out = {r["test_name"]: r for r in labs.parse_lab_reports(pages_of(spark, [g[0] for g in GOLDEN_LINES])).collect()}
    assert len(out) == len(GOLDEN_LINES)
    for line, name, value, text, flag, low, high, unit in GOLDEN_LINES:
        r = out[name]
        assert (r["result_value"], r["result_text"], r["result_flag"]) == (value, text, flag), line
        assert (r["reference_range_low"], r["reference_range_high"], r["result_unit"]) == (low, high, unit), line
        assert r["is_abnormal"] == (flag in ("H", "L"))
        assert r["panel_name"] == "LIPID PANEL, STANDARD" and r["test_date"] == D(2026, 1, 10)


def test_lines_that_give_no_result(spark):
    assert labs.parse_lab_reports(pages_of(spark, NO_RESULT_LINES)).count() == 0


def test_strict_mode_fixes_header_and_flag_quirks(spark):
    lines = ["INSULIN 7.2 Reference Range: <18.4 uIU/mL", "APPEARANCE NORMAL Reference Range: CLEAR"]
    out = {r["test_name"]: r for r in labs.parse_lab_reports(pages_of(spark, lines), strict=True).collect()}
    assert out["INSULIN"]["result_value"] == 7.2
    assert out["APPEARANCE"]["result_text"] == "NORMAL" and out["APPEARANCE"]["result_flag"] is None


def test_panel_carries_across_pages_of_one_file(spark):
    # Report text made up for the test.
    rows = [("/r/a.pdf", 1, dt.datetime(2026, 1, 1), 1, "CBC (INCLUDES DIFF/PLT)\nWBC 5.1 Reference Range: 3.8-10.8"),
            ("/r/a.pdf", 1, dt.datetime(2026, 1, 1), 2, "RBC 4.9 Reference Range: 4.2-5.8"),
            ("/r/b.pdf", 1, dt.datetime(2026, 1, 1), 1, "RBC 4.9 Reference Range: 4.2-5.8")]
    pages = spark.createDataFrame(rows, "file string, subject_id bigint, mtime timestamp_ntz, page_no int, text string")
    got = {(r["file"], r["page_no"]): r["panel_name"]
           for r in labs.panel_carry_forward(labs.report_lines(pages)).collect()}
    assert got == {("/r/a.pdf", 1): "CBC (INCLUDES DIFF/PLT)", ("/r/a.pdf", 2): "CBC (INCLUDES DIFF/PLT)",
                   ("/r/b.pdf", 1): "Uncategorized"}


@pytest.mark.parametrize("cell, value, flag, text", [
    ("105.0 H", 105.0, "H", "105.0 H"), ("NEGATIVE", None, None, "NEGATIVE"), ("NORMAL", None, "L", "NORMAL"),
    ("5.9", 5.9, None, "5.9"), (None, None, None, None), ("", None, None, None), ("  ", None, None, "")])
def test_bare_result_cells(spark, cell, value, flag, text):
    from vitalspark.functions.labtext import value_and_flag
    v = value_and_flag(F.col("c"))
    got = spark.createDataFrame([(cell,)], "c string").select(v["value"], v["flag"], v["text"]).first()
    assert tuple(got) == (value, flag, text)


def test_missing_columns_are_named_in_required_order(spark):
    from vitalspark.sources.exports import missing_columns
    files = spark.createDataFrame(
        [("/a.csv", 1, "meals", "Date, Meal Name ,Calories,Fat"), ("/b.csv", 1, "workouts", "Type,Date,Calories"),
         ("/c.csv", 1, "scale", "Time of Measurement,Weight(lb),BMI,Body Fat(%)"), ("/d.pdf", 1, "lab_reports", None)],
        "path string, subject_id bigint, source string, header string")
    got = {r["path"]: r["missing"] for r in missing_columns(files).collect()}
    assert got == {"/a.csv": ["Meal", "Protein (g)", "Carbohydrates (g)", "Fat (g)"], "/b.csv": ["Activity Type"]}


def test_header_names_map_to_stored_columns(spark):
    from vitalspark.sources.exports import standardize_columns
    files = spark.createDataFrame(
        [("meals", "Date,Meal,Fat (g),Fat,Vitamin A,Meal Name"), ("workouts", "Activity Type,Calories,Steps"),
         ("scale", "Time of Measurement,Weight(kg),BMR(kcal),Remarks")], "source string, header string")
    got = {(r["source"], r["header_name"]): r["target"] for r in standardize_columns(files).collect()}
    assert got == {("meals", "Date"): "date", ("meals", "Meal"): None, ("meals", "Fat (g)"): "fat_g",
                   ("meals", "Fat"): None, ("meals", "Vitamin A"): "vitamin_a", ("meals", "Meal Name"): None,
                   ("workouts", "Activity Type"): None, ("workouts", "Calories"): "calories_burned",
                   ("workouts", "Steps"): "steps", ("scale", "Time of Measurement"): "date",
                   ("scale", "Weight(kg)"): None, ("scale", "BMR(kcal)"): "bmr_kcal", ("scale", "Remarks"): None}


@pytest.mark.parametrize("ref, low, high, unit", [
    ("65-99 mg/dL", 65.0, 99.0, "mg/dL"), ("> OR = 40 mg/dL", 40.0, None, "mg/dL"), ("<150", None, 150.0, None),
    (">=40", None, None, None), ("< OR = 5 /HPF", None, None, None), ("<= 5.7 %", None, 5.7, "%"),
    ("3.8 - 10.8 Thousand/uL", 3.8, 10.8, "Thousand/uL"), ("1.001-1.035", 1.001, 1.035, None),
    ("NEGATIVE pg/mL", None, None, "pg/mL")])
def test_reference_range_bounds_and_units(spark, ref, low, high, unit):
    from vitalspark.functions import labtext as lt
    c = F.col("r")
    got = spark.createDataFrame([(ref,)], "r string").select(lt.range_low(c), lt.range_high(c), lt.result_unit(c)).first()
    assert tuple(got) == (low, high, unit)
