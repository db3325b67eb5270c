"""The meal stream keeps the newest file's sums per day, whatever the arrival order."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vitalspark.plans.history import daily_per_file, newest_file_per_day
from vitalspark.schemas import NUTRIENTS
from vitalspark.streaming.meal_stream import maintained_table, rejected_rows, start_meal_stream

HEADER = ("Date,Meal,Calories,Fat (g),Saturated Fat,Polyunsaturated Fat,Monounsaturated Fat,Cholesterol,"
          "Sodium (mg),Carbohydrates (g),Fiber,Sugar,Protein (g)")


def test_stream_equals_newest_file_per_day_for_any_arrival_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old, new = "/e/subject_id=1/myfitnesspal/old.csv", "/e/subject_id=1/myfitnesspal/new.csv"
    listing = spark.createDataFrame(
        [(old, 1, "meals", dt.datetime(2026, 1, 1), 1, HEADER), (new, 1, "meals", dt.datetime(2026, 2, 1), 1, HEADER),
         ("/e/subject_id=1/myfitnesspal/x.txt", 1, "meals", dt.datetime(2026, 3, 1), 1, HEADER)],
        "path string, subject_id bigint, source string, mtime timestamp_ntz, size_bytes bigint, header string")
    rows = [(1, new, "2026-01-05", "Lunch", 100.5), (1, new, "2026-01-05", "Dinner", 200.0),
            (1, old, "2026-01-05", "Lunch", 999.0), (1, old, "2026-01-04", "Lunch", 50.0),
            (1, old, "junk", "Lunch", 1.0), (1, "/e/subject_id=1/myfitnesspal/x.txt", "2026-01-05", "Lunch", 7.0)]
    schema = "subject_id bigint, export_file string, date string, meal string, calories double"
    meals = spark.createDataFrame(rows, schema)
    for n in NUTRIENTS:
        meals = meals.withColumn(n, F.lit(1.0))
    source = os.path.join(root, "arrivals")
    # Newest file first, and its rows split over two files, so the older file
    # arrives late and a file's rows come in two micro-batches.
    for i, part in enumerate([meals.where(F.col("meal") == "Lunch").where(F.col("export_file") == new),
                              meals.where(F.col("meal") == "Dinner"),
                              meals.where(F.col("export_file") != new)]):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"part={i}"))
        for name in os.listdir(os.path.join(source, f"part={i}")):
            os.utime(os.path.join(source, f"part={i}", name), (1_700_000_000 + i, 1_700_000_000 + i))
    query = start_meal_stream(spark, source, meals.schema.add("part", "integer"), listing,
                              os.path.join(root, "state"), max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["date"]: (r["source_file"], r["calories"], r["meal_count"])
           for r in maintained_table(spark, os.path.join(root, "state")).collect()}
    assert got == {dt.date(2026, 1, 5): (new, 301, 2), dt.date(2026, 1, 4): (old, 50, 1)}
    expected = newest_file_per_day(daily_per_file(listing, meals)).collect()
    assert {r["date"]: (r["source_file"], r["calories"], r["meal_count"]) for r in expected} == got


def test_stopped_stream_goes_on_without_losing_or_repeating_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = os.path.join(root, "arrivals"), os.path.join(root, "state")
    names = [f"/e/subject_id=1/myfitnesspal/{i}.csv" for i in range(3)]
    listing = spark.createDataFrame([(n, 1, "meals", dt.datetime(2026, 1, 1 + i), 1, HEADER) for i, n in enumerate(names)],
                                    "path string, subject_id bigint, source string, mtime timestamp_ntz, size_bytes bigint, header string")

    def arrive(number, *rows):
        meals = spark.createDataFrame([(1, names[number], *row) for row in rows],
                                      "subject_id bigint, export_file string, date string, meal string, calories double")
        meals = meals.withColumns({n: F.lit(1.0) for n in NUTRIENTS})
        meals.coalesce(1).write.mode("append").parquet(source)
        return meals.schema

    def run(schema):
        query = start_meal_stream(spark, source, schema, listing, state, max_files_per_trigger=1)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return {r["date"].day: (r["source_file"], r["calories"], r["meal_count"]) for r in maintained_table(spark, state).collect()}

    schema = arrive(0, ("2026-01-05", "Lunch", 100.0), ("2026-01-06", "Lunch", 50.0), ("junk", "Lunch", 1.0))
    first = {5: (names[0], 100, 1), 6: (names[0], 50, 1)}
    assert run(schema) == first
    # Stopped after it merged the batch and before it noted that, the stream does the batch again.
    commits = os.path.join(state, "checkpoint", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    assert run(schema) == first
    arrive(0, ("2026-01-05", "Dinner", 10.0))
    arrive(2, ("2026-01-06", "Lunch", 70.0), ("x", "Lunch", 1.0))
    assert run(schema) == {5: (names[0], 110, 2), 6: (names[2], 70, 1)} == run(schema)
    assert {r["export_file"]: r["bad_dates"] for r in rejected_rows(spark, state).collect()} == {names[0]: 1, names[2]: 1}


def test_backlog_of_many_small_exports_is_one_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = os.path.join(root, "arrivals"), os.path.join(root, "state")
    names = [f"/e/subject_id=1/myfitnesspal/{i:02}.csv" for i in range(60)]
    listing = spark.createDataFrame([(n, 1, "meals", dt.datetime(2026, 1, 1, 0, i), 1, HEADER) for i, n in enumerate(names)],
                                    "path string, subject_id bigint, source string, mtime timestamp_ntz, size_bytes bigint, header string")
    meals = spark.createDataFrame([(1, n, "2026-01-05", "Lunch", float(i)) for i, n in enumerate(names)],
                                  "subject_id bigint, export_file string, date string, meal string, calories double")
    meals = meals.withColumns({n: F.lit(1.0) for n in NUTRIENTS})
    meals.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(source)
    query = start_meal_stream(spark, source, meals.schema, listing, state)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(os.listdir(os.path.join(state, "table", "batches"))) == 1
    assert [(r["source_file"], r["calories"]) for r in maintained_table(spark, state).collect()] == [(names[59], 59)]
