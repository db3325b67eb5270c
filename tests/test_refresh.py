"""The refresh loads: idempotent reruns, header checks and the date check."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paths import folder
from vitalspark.plans import refresh
from vitalspark.schemas import NUTRIENTS, NUTRITION_COLUMNS
from vitalspark.tables import Tables

LOAD_TS = "2026-03-01 00:00:00"
HEADER = ("Date,Meal,Calories,Fat (g),Saturated Fat,Polyunsaturated Fat,Monounsaturated Fat,Cholesterol,"
          "Sodium (mg),Carbohydrates (g),Fiber,Sugar,Protein (g)")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def listing(spark, rows):
    return spark.createDataFrame(rows, "path string, subject_id bigint, source string, "
                                       "mtime timestamp_ntz, size_bytes bigint, header string")


def meal_rows(spark, rows):
    df = spark.createDataFrame(rows, "subject_id bigint, export_file string, date string, meal string, calories double")
    for n in NUTRIENTS:
        df = df.withColumn(n, F.lit(1.0))
    return df


def empty_store(spark):
    types = {c: "double" for c in NUTRITION_COLUMNS}
    types.update({"subject_id": "bigint", "date": "date", "calories": "int", "meal_count": "int",
                  "created_at": "timestamp_ntz"})
    return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in NUTRITION_COLUMNS))


def test_rerun_inserts_nothing_and_keeps_the_table(spark):
    t = Tables(spark, folder("sf0.001"))
    out1, out2 = os.path.join(scratch(), "n"), os.path.join(scratch(), "n")
    first = refresh.refresh_nutrition(t.export_files, t.meal_log, t.nutrition_store, LOAD_TS, out1)
    second = refresh.refresh_nutrition(t.export_files, t.meal_log, first.table, LOAD_TS, out2)
    assert sum(r["inserted"] for r in second.report.collect()) == 0
    assert sorted(tuple(r) for r in second.table.collect()) == sorted(tuple(r) for r in first.table.collect())


def test_subject_with_incomplete_header_is_skipped(spark):
    files = listing(spark, [("/e/subject_id=1/myfitnesspal/a.csv", 1, "meals", dt.datetime(2026, 1, 2), 10, HEADER),
                            ("/e/subject_id=2/myfitnesspal/b.csv", 2, "meals", dt.datetime(2026, 1, 2), 10,
                             "Date,Meal Name,Calories")])
    rows = meal_rows(spark, [(1, "/e/subject_id=1/myfitnesspal/a.csv", "2026-01-01", "Lunch", 500.0),
                             (1, "/e/subject_id=1/myfitnesspal/a.csv", "junk", "Lunch", 500.0),
                             (2, "/e/subject_id=2/myfitnesspal/b.csv", "2026-01-01", None, 800.0)])
    result = refresh.refresh_nutrition(files, rows, empty_store(spark), LOAD_TS)
    assert [tuple(r) for r in result.report.collect()] == [(1, 1, 0, 1)]
    assert [r["subject_id"] for r in result.skipped.collect()] == [2]
    assert result.table.first()["created_at"] == dt.datetime(2026, 3, 1)


def test_file_without_any_good_date_stops_the_load_before_writing(spark):
    files = listing(spark, [("/e/subject_id=1/myfitnesspal/a.csv", 1, "meals", dt.datetime(2026, 1, 2), 10, HEADER)])
    rows = meal_rows(spark, [(1, "/e/subject_id=1/myfitnesspal/a.csv", "junk", "Lunch", 500.0)])
    out = os.path.join(scratch(), "n")
    with pytest.raises(Exception, match="no parsable date"):
        refresh.refresh_nutrition(files, rows, empty_store(spark), LOAD_TS, out)
    assert not os.path.exists(out)
