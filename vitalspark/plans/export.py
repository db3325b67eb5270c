"""Each subject's CSV download: daily rows, an AVERAGE row, then lab results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators import analytics as an
from vitalspark.operators.lab_analytics import lab_panel_filter

LAB_EXPORT_COLUMNS = ("test_date", "panel_name", "test_name", "result_value", "result_text",
                      "result_flag", "result_unit", "reference_range_text", "reference_range_low",
                      "reference_range_high", "is_abnormal", "notes", "lab_name")
CSV_OPTIONS = {"emptyValue": "", "nullValue": "", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _csv_line(cols) -> F.Column:
    return F.to_csv(F.struct(*(F.col(c).cast("string").alias(c) for c in cols)), CSV_OPTIONS)


def _header(cols) -> str:
    return ",".join(cols)


def health_export_lines(daily: DataFrame, labs: DataFrame, start_date, end_date, panels=(),
                        subjects: DataFrame | None = None) -> DataFrame:
    """The lines of each subject's download as ``(subject_id, section, sort_key, line)``.

    Sections in order: daily header, daily rows by date, the AVERAGE row, two
    blank lines, ``LAB_RESULTS``, the lab header, lab rows by date and test.
    The lab header is left out when the subject has no lab rows.
    """
    rows = an.average_row(an.daily_in_range(daily, start_date, end_date), subjects)
    cols = [c for c in rows.columns if c != "subject_id"]
    body = rows.select("subject_id",
                       F.when(F.col("day") == "AVERAGE", 2).otherwise(1).alias("section"),
                       F.col("day").alias("sort_key"), _csv_line(cols).alias("line"))
    people = rows.select("subject_id").distinct()
    def part(section, key, line):
        return F.struct(F.lit(section).alias("section"), F.lit(key).alias("sort_key"),
                        F.lit(line).alias("line"))
    fixed = people.select("subject_id", F.explode(F.array(
        part(0, "", _header(["date", *cols[1:]])), part(3, "1", ""), part(3, "2", ""),
        part(4, "", "LAB_RESULTS"))).alias("s")).select("subject_id", "s.*")
    lab_rows = lab_panel_filter(labs, start_date, end_date, panels)
    lab_lines = lab_rows.select("subject_id", F.lit(6).alias("section"),
                                F.concat_ws("|", F.col("test_date").cast("string"), "test_name",
                                            "panel_name").alias("sort_key"),
                                _csv_line(LAB_EXPORT_COLUMNS).alias("line"))
    lab_header = lab_rows.select("subject_id").distinct().select(
        "subject_id", F.lit(5).alias("section"), F.lit("").alias("sort_key"),
        F.lit(_header(LAB_EXPORT_COLUMNS)).alias("line"))
    lines = body.unionByName(fixed).unionByName(lab_header).unionByName(lab_lines)
    return lines.join(people, "subject_id", "left_semi")


def write_health_export(lines: DataFrame, folder: str, start_date, end_date) -> str:
    """Write one text file per subject below ``<folder>/range=<start>_<end>/``.

    Each subject's lines go to one task (a subject's download is its daily
    rows plus its labs, bounded by days) and are written in order.
    """
    out = os.path.join(folder, f"range={start_date}_{end_date}")
    (lines.repartition("subject_id").sortWithinPartitions("subject_id", "section", "sort_key")
     .select("subject_id", F.col("line").alias("value"))
     .write.mode("overwrite").partitionBy("subject_id").text(out))
    return out
