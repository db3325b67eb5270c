"""Newly dropped files and what loads leave out, on small made-up files and rows."""

import datetime as dt
import os
import uuid

import pytest

from vitalspark.operators.lab_habits import lab_habit_correlation
from vitalspark.operators.load_checks import lab_conflicts, skipped_loads
from vitalspark.plans import inbox as loads
from vitalspark.schemas import ACTIVITY_TYPES, BODY_TYPES, NUTRITION_TYPES
from vitalspark.session import run_folder
from vitalspark.sources import inbox

D = dt.date
MEALS = "Date,Meal,Calories,Protein (g),Carbohydrates (g),Fat (g)"


def raw(spark, files):
    rows = [(f"/in/{name}", dt.datetime(2026, 1, 1 + i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, mtime timestamp_ntz, content binary")


def scratch(spark):
    return run_folder(spark, "test-inbox", uuid.uuid4().hex)


def table(spark, types, rows=()):
    names = list(types)
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ", ".join(f"{n} {t}" for n, t in types.items()))


def test_listing_reads_first_lines_only(spark):
    files = [("subject_id=1/garmin/Activities (1) 100%+é.csv", b"\xef\xbb\xbfa,b\r\n\xff\xfe"), ("subject_id=1/garmin/x.csv", b"\xff\nab"),
             ("subject_id=1/garmin/y.CSV", b"a\n"), ("subject_id=1/garmin/z.csv", b""), ("subject_id=1/stray.csv", b"a"),
             ("subject_id=2/lab_results/r.pdf", b"text"), ("subject_id=2/other/r.csv", b"a"), ("subject_id=2/fitindex/deep/r.csv", b"a")]
    found = {os.path.basename(r.path): (r.subject_id, r.source, r.size_bytes, r.header) for r in inbox.list_raw_files(raw(spark, files)).collect()}
    assert found == {"Activities (1) 100%+é.csv": (1, "workouts", 10, "a,b"), "x.csv": (1, "workouts", 4, None), "y.CSV": (1, "workouts", 2, None),
                     "z.csv": (1, "workouts", 0, None), "r.pdf": (2, "lab_reports", 4, None)}


def test_export_folder_replaces_days_and_keeps_those_of_unusable_files(spark):
    good = (f"\ufeff{MEALS},Iron\r\n" '2026-01-02,"Late\r\n""snack"", big","1,200",5,,3,1\r\n' "junk,Lunch,1,1,1,1,1").encode()
    files = [("subject_id=1/myfitnesspal/a.csv", good), ("subject_id=2/myfitnesspal/a.csv", f"{MEALS}\n2026-01-02,L,1,1,1,1\n".encode()),
             ("subject_id=2/myfitnesspal/b.csv", f"{MEALS}\n2026-01-02,L,1,1,1,1\n".encode() + b"\xff"),
             ("subject_id=3/myfitnesspal/a.csv", b"Date,Meal\n2026-01-02,L\n")]
    stored = [{"subject_id": s, "date": D(2026, 1, day), "calories": 7, "iron": 9.0} for s in (1, 2, 3) for day in (1, 2)]
    folder = scratch(spark)
    days = loads.load_export_folder(raw(spark, files), table(spark, NUTRITION_TYPES, stored), table(spark, ACTIVITY_TYPES),
                                    table(spark, BODY_TYPES), "2026-02-01 00:00:00", folder)
    assert {(r.subject_id, r.date.day): (r.calories_intake, r.iron) for r in days.collect()} == {
        (1, 1): (7, 9.0), (1, 2): (1200, 1.0), (2, 1): (7, 9.0), (2, 2): (7, 9.0), (3, 1): (7, 9.0), (3, 2): (7, 9.0)}
    unusable = spark.read.parquet(f"{folder}/unusable").where("source = 'meals'").collect()
    assert {r.subject_id: r.reason for r in unusable} == {2: "not_utf8", 3: "missing_columns"}
    assert spark.read.parquet(f"{folder}/nutrition_daily_report").first().bad_dates == 1


def test_report_log_counts_and_fails_without_results(spark):
    text = b"GLUCOSE 105 H Reference Range: 65-99 mg/dL\n\f  \n\fSODIUM 140 Reference Range: 135-146 mmol/L"
    bad = ("subject_id=1/lab_results/x_1_5_2026.pdf", b"\xff")
    log = loads.lab_report_log(raw(spark, [("subject_id=1/lab_results/r_1_4_2026.pdf", text), bad]), scratch(spark))
    assert {tuple(r)[1:] for r in log.collect()} == {(1, D(2026, 1, 4), True, 2, 2, 1), (1, D(2026, 1, 5), False, 0, 0, 0)}
    for files, message in (([bad], "yields a result"), ([("subject_id=1/garmin/a.csv", b"")], "no lab report file")):
        with pytest.raises(RuntimeError, match=message):
            loads.lab_report_log(raw(spark, files), scratch(spark))


def test_skipped_loads_give_the_first_reason(spark):
    files = [(1, "meals", "m1", MEALS), (1, "workouts", "w1", "Date,Calories"), (2, "scale", "s2", None), (2, "meals", "m2", MEALS)]
    listing = spark.createDataFrame([(s, src, f"{p}.csv", dt.datetime(2026, 1, 1), h) for s, src, p, h in files],
                                    "subject_id long, source string, path string, mtime timestamp_ntz, header string")
    meals = spark.createDataFrame([(1, "m1.csv", "2026-01-01"), (2, "m2.csv", "junk")], "subject_id long, export_file string, date string")
    scale = spark.createDataFrame([], "subject_id long, export_file string, time_of_measurement string, weight_lb double")
    found = {(r.subject_id, r.source): (r.reason, r.missing) for r in skipped_loads(listing, meals, meals.limit(0), scale).collect()}
    assert found == {(1, "workouts"): ("missing_columns", ["Activity Type"]), (1, "scale"): ("no_export", None),
                     (2, "meals"): ("no_valid_rows", None), (2, "workouts"): ("no_export", None),
                     (2, "scale"): ("missing_columns", ["Time of Measurement", "Weight(lb)", "BMI", "Body Fat(%)"])}


def test_conflicts_ignore_empty_text_and_compare_text_without_values(spark):
    key = "subject_id long, test_date date, test_name string, result_value double, result_flag string, result_text string"
    day = D(2026, 1, 1)
    new = [(1, day, "A", 1.0, None, "1"), (1, day, "B", 2.0, "H", "2 H"), (1, day, "C", None, None, "NEGATIVE"), (1, day, "D", 1.0, None, "1")]
    stored = [(1, day, "A", 1.0, "", "1.0"), (1, day, "B", 2.0, "", "2"), (1, day, "C", float("nan"), "", "POSITIVE"), (1, day, "d", 5.0, "", "")]
    parsed = spark.createDataFrame([("f", 1, i, *r) for i, r in enumerate(new)], f"file string, page_no int, line_no int, {key}")
    assert sorted(r.test_name for r in lab_conflicts(parsed, spark.createDataFrame(stored, key)).collect()) == ["B", "C"]


def test_habits_use_the_days_up_to_the_draw(spark):
    labs = spark.createDataFrame([(s, D(2026, 3, 1), "T", y) for s, y in ((1, 1.0), (2, 2.0), (3, 3.0), (4, None))],
                                 "subject_id long, test_date date, test_name string, result_value double")
    days = [(s, D(2026, 3, 1) - dt.timedelta(back), value) for s in (1, 2, 3)
            for back, value in ((0, 100 * s), (30, 300 * s), (31, 9999), (-1, 9999))]
    daily = spark.createDataFrame([(s, date, v, None, 5, None) for s, date, v in days], "subject_id long, date date, calories_intake int, "
                                  "calories_burned int, net_calories int, weight_lb double")
    found = {r.measure: (r.n, r.r, r.label) for r in lab_habit_correlation(labs, daily).collect()}
    assert found == {"calories_intake": (3, pytest.approx(1.0), "Strong positive"), "net_calories": (3, None, None)}
