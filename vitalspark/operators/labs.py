"""Lab report pages to result rows, as a chain of DataFrame steps.

pages -> report_lines -> panel_carry_forward -> result_lines ->
numeric_results / text_results -> ranges, units -> abnormal_flags, with the
test date taken from each report's file name.  Every step is a native
expression; only the decoding of report files (see ``sources.reports``)
runs Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions import labtext as lt
from vitalspark.functions.dates import date_from_stem, file_stem
from vitalspark.functions.text import strip

LINE_KEY = ("file", "page_no", "line_no")


def report_date(pages: DataFrame) -> DataFrame:
    """Test date of each report: M_D_Y in its file name, else its mtime's date."""
    files = (pages.groupBy("file").agg(F.max("mtime").alias("mtime"))
             .withColumn("named", date_from_stem(file_stem(F.col("file")))))
    return files.select("file", F.coalesce("named", F.to_date("mtime")).alias("test_date"),
                        F.col("named").isNotNull().alias("from_name"))


def report_lines(pages: DataFrame) -> DataFrame:
    """Numbered, stripped, non-empty lines of each page (1-based line_no)."""
    pieces = pages.where(F.col("text").isNotNull()).select(
        "file", "subject_id", "page_no",
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "piece"))
    return (pieces.select("file", "subject_id", "page_no", (F.col("pos") + 1).alias("line_no"),
                          strip(F.col("piece")).alias("line"))
            .where(F.col("line") != ""))


def panel_carry_forward(lines: DataFrame, strict: bool = False,
                        keep_headers: bool = False) -> DataFrame:
    """Each non-header line with the latest panel header before it in its file.

    Done in two levels so no file has to fit one task: a window per page
    carries headers down the page, and a window over one summary row per
    page carries each page's last header into the pages after it.
    """
    lines = lines.withColumn("is_header", lt.is_header(F.col("line"), strict))
    header = F.when(F.col("is_header"), F.col("line"))
    in_page = Window.partitionBy("file", "page_no").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("page_panel", F.last(header, ignorenulls=True).over(in_page))
    per_page = (lines.groupBy("file", "page_no")
                .agg(F.max_by(header, F.when(F.col("is_header"), F.col("line_no")))
                     .alias("last_header")))
    earlier = Window.partitionBy("file").orderBy("page_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = per_page.select("file", "page_no",
                              F.last("last_header", ignorenulls=True).over(earlier)
                              .alias("carried_panel"))
    out = lines.join(carried, ["file", "page_no"], "left").withColumn(
        "panel_name", F.coalesce("page_panel", "carried_panel", F.lit(lt.NO_PANEL)))
    if not keep_headers:
        out = out.where(~F.col("is_header"))
    return out.drop("page_panel", "carried_panel")


def result_lines(lines_with_panel: DataFrame, skip_prefixes=lt.SKIP_PREFIXES) -> DataFrame:
    """Lines that look like results, split into test part and range part."""
    test_info, ref_info = lt.split_at_marker(F.col("line"))
    return (lines_with_panel.where(lt.is_result_candidate(F.col("line"), skip_prefixes))
            .withColumn("test_info", test_info).withColumn("ref_info", ref_info))


def numeric_results(results: DataFrame) -> DataFrame:
    """Result lines whose test part ends in a number (with optional H/L flag)."""
    n = lt.numeric_result(F.col("test_info"))
    return results.where(n["matched"]).select(
        "*", n["test_name"].alias("test_name"), n["result_value"].alias("result_value"),
        n["result_flag"].alias("result_flag"), n["result_text"].alias("result_text"))


def text_results(results: DataFrame, strict: bool = False) -> DataFrame:
    """Result lines without a trailing number: a trailing flag or an upper-case word."""
    n = lt.numeric_result(F.col("test_info"))
    t = lt.text_result(F.col("test_info"), strict)
    return results.where(~n["matched"] & t["matched"]).select(
        "*", t["test_name"].alias("test_name"), F.lit(None).cast("double").alias("result_value"),
        t["result_flag"].alias("result_flag"), t["result_text"].alias("result_text"))


def reference_ranges(results: DataFrame) -> DataFrame:
    return results.withColumn("reference_range_low", lt.range_low(F.col("ref_info"))) \
        .withColumn("reference_range_high", lt.range_high(F.col("ref_info")))


def result_units(results: DataFrame) -> DataFrame:
    return results.withColumn("result_unit", lt.result_unit(F.col("ref_info")))


def abnormal_flags(parsed: DataFrame, min_name_length: int = 3) -> DataFrame:
    """Drop too-short test names; abnormal exactly when flagged H or L."""
    return (parsed.where(F.length("test_name") >= min_name_length)
            .withColumn("is_abnormal", lt.abnormal(F.col("result_flag"))))


RESULT_COLUMNS = ("subject_id", "file", "page_no", "line_no", "test_date", "panel_name",
                  "test_name", "result_value", "result_text", "result_flag", "result_unit",
                  "reference_range_text", "reference_range_low", "reference_range_high",
                  "is_abnormal")


def parse_lab_reports(pages: DataFrame, strict: bool = False,
                      skip_prefixes=lt.SKIP_PREFIXES) -> DataFrame:
    """All report pages to one row per reported test result.

    ``strict=False`` reads lines exactly by the established rules, quirks
    included (an insulin result line reads as a header, ``NORMAL`` ends in an
    L flag).  ``strict=True`` never takes a result line for a header and only
    takes a flag that stands as its own word.
    """
    lines = panel_carry_forward(report_lines(pages), strict)
    results = result_lines(lines, skip_prefixes)
    parsed = numeric_results(results).unionByName(text_results(results, strict))
    parsed = result_units(reference_ranges(parsed))
    parsed = abnormal_flags(parsed).withColumn("reference_range_text", F.col("ref_info"))
    dates = report_date(pages)
    return parsed.join(dates.select("file", "test_date"), "file").select(*RESULT_COLUMNS)
