"""The diary over all exports, flag audit and lasting snapshots, on small hand-worked rows."""

import datetime as dt
import tempfile

import pytest

from paths import folder
from vitalspark.operators import diary, lab_analytics
from vitalspark.plans import catalog
from vitalspark.sources import snapshots


def test_versions_of_a_day(spark):
    at = lambda d: dt.datetime(2026, 1, d)
    day = dt.date(2025, 12, 1)
    rows = [(1, day, "a", at(1), 500, 10.0, 5.0, 1.0, 2), (1, day, "b", at(2), 500, 10.0004, 5.0, 1.0, 2),
            (1, day, "c", at(3), 500, 11.0, 5.0, 1.0, 2), (1, day, "d", at(3), 500, 10.0, 5.0, 1.0, 2),
            (2, day, "e", at(1), 0, 0.0, 0.0, 0.0, 1)]
    per_file = spark.createDataFrame(rows, "subject_id bigint, date date, export_file string, mtime timestamp_ntz, calories int, "
                                           "protein_g double, carbohydrates_g double, fat_g double, meal_count int")
    found = diary.diary_revisions(per_file).orderBy("subject_id", "version").collect()
    assert [(r.subject_id, r.version, r.source_file, r.valid_from, r.valid_to) for r in found] == [
        (1, 1, "a", at(1), at(3)), (1, 2, "c", at(3), at(3)), (1, 3, "d", at(3), None), (2, 1, "e", at(1), None)]


def test_last_versions_are_the_rebuilt_history(spark):
    versions = catalog.diary_revisions(spark, folder("sf0.001")).where("valid_to IS NULL")
    history = catalog.rebuild_nutrition_history(spark, folder("sf0.001"))
    values = ["subject_id", "date", "calories", "meal_count"]
    assert sorted(versions.select(values).collect()) == sorted(history.select(values).collect())


def test_calories_by_meal(spark):
    files = spark.createDataFrame([(1, "old", 1), (1, "new", 2)], "subject_id bigint, path string, mtime int")
    log = spark.createDataFrame([
        (1, "old", "2026-01-01", "Lunch", 900.0), (1, "old", "2026-01-02", " lunch ", 300.0), (1, "new", "2026-01-01", "LUNCH", 100.0),
        (1, "new", "2026-01-01", "Dîner", 300.0), (1, "new", "2026-01-01", "DÎNER", None), (1, "new", "2026-01-01", " ", 100.0),
        (1, "new", "junk", "Lunch", 70.0), (1, "other", "2026-01-09", "Lunch", 70.0)],
        "subject_id bigint, export_file string, date string, meal string, calories double")
    found = {r.meal: (r.days, r.entries, r.calories, r.per_day, r.share) for r in diary.calories_by_meal(files, log).collect()}
    assert found == {"lunch": (2, 2, 400.0, 200.0, 0.5), "dîner": (1, 2, 300.0, 300.0, 0.375), "unnamed": (1, 1, 100.0, 100.0, 0.125)}


@pytest.mark.parametrize("value, low, high, flag, abnormal, expected", [
    (5.0, 6.0, 9.0, "", None, ("missed", "below")), (6.0, 6.0, 9.0, "L", True, ("unfounded", "inside")),
    (5.0, 6.0, 9.0, "H", True, ("wrong_side", "below")), (9.5, None, 9.0, "L", True, ("wrong_side", "above")),
    (9.5, 6.0, float("nan"), "", False, None), (9.5, 6.0, 9.0, "H", True, None), (float("nan"), 6.0, 9.0, "H", True, None)])
def test_flag_audit(spark, value, low, high, flag, abnormal, expected):
    labs = spark.createDataFrame([(1, dt.date(2026, 1, 1), "T", value, low, high, flag, abnormal)],
                                 "subject_id bigint, test_date date, test_name string, result_value double, reference_range_low double, "
                                 "reference_range_high double, result_flag string, is_abnormal boolean")
    assert [(r.finding, r.side) for r in lab_analytics.lab_flag_audit(labs).collect()] == ([expected] if expected else [])


def test_the_latest_finished_snapshot_is_found_by_name(spark):
    at = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert snapshots.latest_snapshot(spark, at, "extract", "meals") is None
    first, second = snapshots.new_run_id(), snapshots.new_run_id()
    assert first < second
    for run, rows in ((first, 3), (second, 5)):
        snapshots.stage_snapshot(spark.range(rows), at, run, "extract", "meals")
    snapshots.stage_snapshot(spark.range(7), at, second + "9", "transform", "meals")
    assert snapshots.latest_snapshot(spark, at, "extract", "meals").count() == 5
