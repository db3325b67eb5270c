"""File sources and sinks: report files, CSV exports, table writes, history."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paths import folder
from vitalspark.operators import labs
from vitalspark.plans import catalog, export, history
from vitalspark.sources import exports, reports, snapshots
from vitalspark.sources.store import write_table
from vitalspark.tables import Tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_report_files_decode_into_pages_and_parse(spark):
    root = scratch()
    subject = os.path.join(root, "subject_id=7")
    os.makedirs(subject)
    # Report text made up for the test: two pages split by a form feed.
    with open(os.path.join(subject, "labreport_1_10_2026.pdf"), "w") as fh:
        fh.write("LIPID PANEL\nLDL 130 H Reference Range: <100 mg/dL\f\nHDL 50 Reference Range: > OR = 40 mg/dL\n")
    with open(os.path.join(subject, "broken_2_2_2026.pdf"), "wb") as fh:
        fh.write(b"\xff\xfe\x00 not utf-8 \xc3\x28")
    pages = reports.read_report_files(spark, root)
    rows = pages.collect()
    assert sorted((r["page_no"] or 0, r["error"] is None) for r in rows) == [(0, False), (1, True), (2, True)]
    good = pages.where(F.col("error").isNull())
    parsed = {r["test_name"]: r for r in labs.parse_lab_reports(good).collect()}
    assert parsed["LDL"]["result_flag"] == "H" and parsed["HDL"]["panel_name"] == "LIPID PANEL"
    assert parsed["HDL"]["subject_id"] == 7 and parsed["HDL"]["test_date"] == dt.date(2026, 1, 10)


def test_report_scan_fails_only_without_usable_reports(spark):
    listing = spark.createDataFrame([("/r/a.pdf", 1, "lab_reports"), ("/r/b.pdf", 1, "lab_reports")],
                                    "path string, subject_id bigint, source string")
    pages = spark.createDataFrame([("/r/a.pdf", 1, "  \n\t"), ("/r/b.pdf", 1, "text")],
                                  "file string, page_no int, text string")
    scan = reports.report_pages_scan(listing, pages)
    assert {r["file"]: r["usable"] for r in scan.collect()} == {"/r/a.pdf": False, "/r/b.pdf": True}
    assert [r["file"] for r in reports.require_usable(scan).collect()] == ["/r/a.pdf"]
    with pytest.raises(RuntimeError):
        reports.require_usable(reports.report_pages_scan(listing, pages.where("file = '/r/a.pdf'")))


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_layouts_are_matched_by_name(spark):
    root = scratch()
    write(os.path.join(root, "subject_id=1", "garmin", "a.csv"),
          "Activity Type,Date,Calories,Steps\nRun,2026-01-05 07:00:00,300,\"2,000\"\n")
    write(os.path.join(root, "subject_id=2", "garmin", "b.csv"),
          "Date,Steps,Calories,Activity Type,Time\n2026-01-06 08:00:00,500,120,Walk,00:10:00\n")
    write(os.path.join(root, "subject_id=2", "garmin", "c.CSV"), "Date\nx\n")
    listing = exports.list_export_files(spark, root)
    assert {r["source"] for r in listing.collect()} == {"workouts"}
    rows = {r["activity_type"]: r for r in exports.csv_scan(spark, root, listing, "workouts").collect()}
    assert rows["Run"]["steps"] == "2,000" and rows["Run"]["calories"] == "300" and rows["Run"]["time"] is None
    assert rows["Walk"]["steps"] == "500" and rows["Walk"]["subject_id"] == 2


def test_csv_names_with_signs_and_long_accented_files(spark):
    root = scratch()
    header = "Activity Type,Date,Calories\n"
    write(os.path.join(root, "subject_id=1", "garmin", "Activities (1) 50%+.csv"), "\ufeff" + header + "Run,2026-01-05,--\n")
    write(os.path.join(root, "subject_id=2", "garmin", "b.csv"), header + "x" + "Vélo,2026-01-05,\"2,150\"\n" * 4000)
    listing = exports.list_export_files(spark, root)
    assert {r["header"] for r in listing.collect()} == {header.strip()}
    rows = exports.csv_scan(spark, root, listing, "workouts").groupBy("subject_id", "calories").count().collect()
    assert {tuple(r) for r in rows} == {(1, "--", 1), (2, "2,150", 4000)}


def test_csv_scan_reads_listed_files_of_one_vendor(spark):
    root = scratch()
    write(os.path.join(root, "subject_id=1", "garmin", "a.csv"), '"Date", Calories,Date\n\n2026-01-05,"say ""1,5""",x\n2026-01-06,,\n')
    write(os.path.join(root, "subject_id=1", "garmin", "unlisted.csv"), "Date\n2026-01-07\n")
    write(os.path.join(root, "subject_id=1", "fitindex", "b.csv"), "Date\na,b,c\n")
    listing = exports.list_export_files(spark, root).where("path NOT LIKE '%unlisted%'")
    rows = exports.csv_scan(spark, root, listing, "workouts")
    assert {(r["date"], r["calories"], r["steps"]) for r in rows.collect()} == {("2026-01-05", 'say "1,5"', None), ("2026-01-06", None, None)}
    assert exports.csv_scan(spark, root, listing.limit(0), "workouts").count() == 0


def test_csv_scan_joins_files_not_lines_and_splits_a_line_once(spark):
    root = scratch()
    write(os.path.join(root, "subject_id=1", "garmin", "a.csv"), "Activity Type,Date,Calories\n" + "Run,2026-01-05,300\n" * 50)
    rows = exports.csv_scan(spark, root, exports.list_export_files(spark, root), "workouts")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner", 1)
    assert above.count("from_csv(") <= 2 and "from_csv(" not in below and "explode(" in above
    assert rows.count() == 50


def test_csv_scan_reads_large_files_line_by_line(spark, monkeypatch):
    root = scratch()
    header = "Activity Type,Date,Calories"
    write(os.path.join(root, "subject_id=1", "garmin", "small.csv"), f"\ufeff{header}\r\nRun,2026-01-05,\"1,200\"\r\n\r\n{header}\r\n")
    write(os.path.join(root, "subject_id=2", "garmin", "large.csv"), f"\ufeff{header}\n" + "Vélo,2026-01-06,5\n\n" * 100 + header)
    listing = exports.list_export_files(spark, root)
    scan = lambda: sorted(tuple(r) for r in exports.csv_scan(spark, root, listing, "workouts").drop("time", "steps", "distance").collect())
    whole = scan()
    assert [r[1:] for r in whole].count((2, "Vélo", "2026-01-06", "5")) == 100 and len(whole) == 101
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", 500)
    assert scan() == whole


def test_number_text_is_the_shortest_decimal(spark):
    from vitalspark.functions.labtext import number_text
    cases = {0.12345678901234: "0.12345678901234", 1e-12: "0.000000000001", 1e30: "1" + "0" * 30 + ".0",
             12345678.9: "12345678.9", 2e7: "20000000.0", 5.0: "5.0"}
    rows = spark.createDataFrame([(k,) for k in cases], "x double").select("x", number_text(F.col("x")).alias("t")).collect()
    assert {r["x"]: r["t"] for r in rows} == cases


@pytest.mark.parametrize("line", ["Run,2026-01-05,300,extra,fields", "Run,2026-01-05", 'Run,"2026-01-05,300'])
def test_malformed_csv_fails_the_scan(spark, line):
    root = scratch()
    write(os.path.join(root, "subject_id=1", "garmin", "a.csv"), f"Activity Type,Date,Calories\n{line}\n")
    listing = exports.list_export_files(spark, root)
    with pytest.raises(Exception):
        exports.csv_scan(spark, root, listing, "workouts").collect()


def test_write_table_never_overwrites_its_input(spark):
    path = os.path.join(scratch(), "t")
    df = write_table(spark.range(3), path, sort_by=None)
    with pytest.raises(ValueError):
        write_table(df.where("id > 0"), path, sort_by=None)
    again = snapshots.stage_snapshot(df, scratch(), "r1", "extract", "ids")
    assert sorted(r["id"] for r in again.collect()) == [0, 1, 2]


def test_history_rebuild_resumes_and_matches_newest_file_per_day(spark):
    t = Tables(spark, folder("sf0.001"))
    out = scratch()
    steps = lambda: sorted(f for f in os.listdir(os.path.join(out, "files")) if f.startswith("step="))
    rebuild = lambda files: sorted(tuple(r) for r in history.rebuild_nutrition_history(spark, files, t.meal_log, out).collect())
    at_once = lambda files: sorted(tuple(r) for r in history.newest_file_per_day(history.daily_per_file(files, t.meal_log))
                                   .select(*history.HISTORY_COLUMNS).collect())
    older = t.export_files.where("mtime < '2026-01-01'")
    assert 0 < older.count() < t.export_files.count()
    assert rebuild(older) == at_once(older)
    # Stopped before its list of files was complete, a step is done again.
    os.remove(os.path.join(out, "files", steps()[0], "_SUCCESS"))
    assert rebuild(older) == at_once(older) and len(steps()) == 1
    # Later exports are summed in a step of their own, and a finished rebuild is only read.
    assert rebuild(t.export_files) == at_once(t.export_files) and len(steps()) == 2
    assert rebuild(t.export_files) == at_once(t.export_files) and len(steps()) == 2
    last = spark.read.parquet(os.path.join(out, "files", steps()[1]))
    assert last.join(older, "path", "left_semi").isEmpty()


def test_history_rebuild_of_nothing_has_typed_columns(spark):
    t = Tables(spark, folder("sf0.001"))
    empty = history.rebuild_nutrition_history(spark, t.export_files.limit(0), t.meal_log, scratch())
    assert empty.count() == 0 and dict(empty.dtypes)["calories"] == "int"


def test_health_export_lines_are_in_order(spark):
    t = Tables(spark, folder("sf0.001"))
    daily = catalog._daily(t)
    lines = export.health_export_lines(daily, t.lab_store, "2025-01-01", "2026-02-28")
    out = export.write_health_export(lines, scratch(), "2025-01-01", "2026-02-28")
    text = spark.read.text(out)
    subject = t.lab_store.select("subject_id").first()[0]
    mine = [r["value"] for r in text.where(F.col("subject_id") == subject).collect()]
    assert mine[0].startswith("date,calories_intake")
    avg_at = next(i for i, line in enumerate(mine) if line.startswith("AVERAGE"))
    assert mine[avg_at + 1:avg_at + 4] == ["", "", "LAB_RESULTS"]
    assert mine[avg_at + 4].startswith("test_date,panel_name")
    days = [line.split(",")[0] for line in mine[1:avg_at]]
    assert days == sorted(days)
