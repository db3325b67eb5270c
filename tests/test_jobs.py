"""Whole jobs checked against their parts: the refresh and the CSV download."""

import csv
import datetime as dt
import io
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paths import folder
from vitalspark.operators import analytics as an
from vitalspark.operators import load_checks, loads
from vitalspark.plans import catalog, export, refresh, refresh_run
from vitalspark.tables import Tables

LOAD_TS = "2026-03-01 00:00:00"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_run_agrees_with_each_load_and_its_tables(spark):
    t = Tables(spark, folder("sf0.001"))
    run = refresh_run.run_refresh(t, LOAD_TS, scratch(), "first")
    log = {(r["subject_id"], r["source"]): r for r in run.log.collect()}
    reasons = {(r["subject_id"], r["source"]): r["reason"]
               for r in load_checks.skipped_loads(t.export_files, t.meal_log, t.workout_log, t.scale_readings).collect()}
    subjects = {r[0] for r in t.export_files.select("subject_id").distinct().collect()}
    assert {k for k in log if k[1] != "lab_reports"} == {(s, source) for s in subjects for source in ("meals", "workouts", "scale")}
    for key, row in log.items():
        if key[1] != "lab_reports":
            assert row["status"] == reasons.get(key, "loaded")
            assert (row["inserted"] is None) == (key in reasons)
    labs = {r["subject_id"]: r for r in refresh.refresh_labs(t.report_pages, t.lab_store, LOAD_TS).report.collect()}
    for (subject, source), row in log.items():
        if source == "lab_reports":
            counts = labs.get(subject)
            assert (row["status"], row["inserted"], row["skipped"]) == (
                ("loaded", counts["inserted"], counts["skipped"] + counts["rejected"]) if counts else ("no_results", None, None))
    summary = {(r["subject_id"], r["table_name"]): r for r in refresh_run.refresh_summary(run).collect()}
    for name, source, day in (("nutrition_daily", "meals", "date"), ("lab_results", "lab_reports", "test_date")):
        days = run.loads[source].table.groupBy("subject_id").agg(F.count_distinct(day).alias("n")).collect()
        assert {r["subject_id"]: summary[(r["subject_id"], name)]["days"] for r in days} == {r["subject_id"]: r["n"] for r in days}


def test_a_stopped_run_does_only_what_is_left(spark, monkeypatch):
    t, out = Tables(spark, folder("sf0.001")), scratch()
    calls = []
    for name in ("refresh_nutrition", "refresh_activity", "refresh_body", "refresh_labs"):
        def load(*args, _name=name, _load=getattr(refresh, name)):
            calls.append(_name)
            if _name in ("refresh_body", "refresh_labs") and calls.count(_name) == 1:
                raise RuntimeError("stopped")
            return _load(*args)
        monkeypatch.setattr(refresh, name, load)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_run.run_refresh(t, LOAD_TS, out, "r1")
    again = refresh_run.run_refresh(t, LOAD_TS, out, "r1")
    assert sorted(calls) == ["refresh_activity", "refresh_body", "refresh_body", "refresh_labs", "refresh_labs", "refresh_nutrition"]
    whole = refresh_run.run_refresh(t, LOAD_TS, out, "r2")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(again.log) == rows(whole.log) and rows(again.report) == rows(whole.report)
    for source, load in whole.loads.items():
        assert rows(again.loads[source].table) == rows(load.table)


def test_lasting_tables_change_only_in_the_months_of_a_run(spark):
    t, out = Tables(spark, folder("sf0.001")), scratch()
    lasting = os.path.join(out, "tables")
    stores = {"nutrition_daily": t.nutrition_store, "activity_daily": t.activity_store, "body_composition": t.body_store}
    for name, store in stores.items():
        store.withColumn("month", loads.month_of()).write.partitionBy("month").parquet(os.path.join(lasting, name))
    (t.lab_store.withColumn("month", loads.month_of("test_date")).withColumn("load", F.lit("before"))
     .write.partitionBy("month", "load").parquet(os.path.join(lasting, "lab_results")))
    files = lambda name: {os.path.relpath(os.path.join(at, f), lasting) for at, _, fs in os.walk(os.path.join(lasting, name)) for f in fs if f.endswith(".parquet")}
    before = {name: files(name) for name in (*stores, "lab_results")}

    def stored():
        read = lambda name: spark.read.parquet(os.path.join(lasting, name))
        return SimpleNamespace(export_files=t.export_files, meal_log=t.meal_log, workout_log=t.workout_log, scale_readings=t.scale_readings,
                               report_pages=t.report_pages, nutrition_store=read("nutrition_daily"), activity_store=read("activity_daily"),
                               body_store=read("body_composition"), lab_store=read("lab_results"))

    run = refresh_run.run_refresh(stored(), LOAD_TS, out, "r1")
    expected = {source: load.table.count() for source, load in run.loads.items()}
    assert all(files(name) == before[name] for name in before)  # The run itself leaves the tables alone.
    for _ in range(2):  # Publishing again changes nothing.
        refresh_run.publish(run, lasting)
        now = stored()
        assert [now.nutrition_store.count(), now.activity_store.count(), now.body_store.count(), now.lab_store.count()] == list(expected.values())
    assert before["lab_results"] <= files("lab_results")
    changed = {r[0] for r in run.loads["meals"].changed.select("month").distinct().collect()}
    assert changed and {f for f in before["nutrition_daily"] if f.split("month=")[1][:7] not in changed} <= files("nutrition_daily")
    second = refresh_run.run_refresh(now, LOAD_TS, out, "r2")
    assert second.log.agg(F.sum("inserted")).first()[0] == 0
    assert refresh_run.refresh_preview(now).count() == 0
    assert refresh_run.refresh_preview(t).count() > 0


def test_health_export_round_trips_daily_rows_and_average(spark):
    t = Tables(spark, folder("sf0.001"))
    daily = an.daily_health(t.nutrition_store, t.activity_store, t.body_store)
    lines = export.health_export_lines(daily, t.lab_store, "2025-01-01", "2026-02-28")
    out = export.write_health_export(lines, scratch(), "2025-01-01", "2026-02-28")
    subject = daily.select("subject_id").first()[0]
    text = [r["value"] for r in spark.read.text(out).where(F.col("subject_id") == subject).collect()]
    end = text.index("")
    parsed = list(csv.DictReader(io.StringIO("\n".join(text[:end]))))
    days = [p for p in parsed if p["date"] != "AVERAGE"]
    mine = daily.where(F.col("subject_id") == subject)
    assert len(days) == mine.count()
    avg = next(p for p in parsed if p["date"] == "AVERAGE")
    expected = mine.agg(F.avg("calories_intake")).first()[0]
    if expected is None:
        assert avg["calories_intake"] == ""
    else:
        assert float(avg["calories_intake"]) == pytest.approx(expected)
    first = min(days, key=lambda p: p["date"])
    row = mine.where(F.col("date") == first["date"]).first()
    assert int(first["net_calories"].split(".")[0]) == row["net_calories"]


def test_health_export_returns_the_written_lines_without_listing_the_downloads(spark):
    like, tables = Tables(spark, folder("sf0.001")), scratch()
    rows = {"nutrition_store": [{"subject_id": i, "date": dt.date(2026, 1, 1), "calories": 100 * i} for i in range(1, 21)],
            "lab_store": [{"subject_id": 1, "test_date": dt.date(2026, 1, 2), "panel_name": "LIPIDS", "test_name": "HDL",
                           "notes": "first line\nsecond line"}],
            "activity_store": [], "body_store": []}
    for name, values in rows.items():
        spark.createDataFrame(values, like(name).schema).coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    lines = catalog.health_export(spark, tables)
    files = lines.inputFiles()
    assert len(files) < 20
    written = spark.read.text(files[0].split("_lines/")[0])
    pairs = lambda df: sorted((r["subject_id"], r["value"]) for r in df.collect())
    assert pairs(lines) == pairs(written)
    assert {r["subject_id"] for r in lines.collect()} == set(range(1, 21))
