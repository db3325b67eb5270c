"""Files newly dropped into the inbox folder, held as bytes: listing, CSV rows and report pages."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import export_number
from vitalspark.schemas import BODY_DOUBLES, BODY_INTS, NUTRIENTS
from vitalspark.sources.exports import RAW_NAMES, VENDOR_SOURCES, raw_name

FOLDER_SOURCES = {**VENDOR_SOURCES, "lab_results": "lab_reports"}
IN_FOLDER = r"/subject_id=([0-9]+)/(" + "|".join(FOLDER_SOURCES) + r")/[^/]+\z"
NUMBERS = {"meals": ("calories", *NUTRIENTS), "workouts": (), "scale": (*BODY_DOUBLES, *BODY_INTS)}


def list_raw_files(raw_files: DataFrame) -> DataFrame:
    """The export listing of raw files ``(path, mtime, content)``.

    Lists files directly in ``.../subject_id=<n>/<vendor>/``.  ``header`` is the first line of
    a ``.csv`` file without its line end and byte-order mark, NULL if it is empty or not UTF-8;
    later bytes never change it.
    """
    text = F.col("content").cast("string")
    line = F.try_validate_utf8(F.substring_index(text, "\n", 1))
    line = F.when(F.instr(text, "\n") > 0, F.regexp_replace(line, r"\r\z", "")).otherwise(line)
    sources = F.create_map(*(F.lit(x) for pair in FOLDER_SOURCES.items() for x in pair))
    return (raw_files.where(F.col("path").rlike(IN_FOLDER))
            .select("path", F.regexp_extract("path", IN_FOLDER, 1).try_cast("bigint").alias("subject_id"),
                    sources[F.regexp_extract("path", IN_FOLDER, 2)].alias("source"), "mtime",
                    F.octet_length("content").cast("bigint").alias("size_bytes"),
                    F.when(F.col("path").endswith(".csv"),
                           F.nullif(F.regexp_replace(line, "^\uFEFF", ""), F.lit(""))).alias("header")))


def report_file_pages(raw_files: DataFrame) -> DataFrame:
    """Pages ``(file, subject_id, mtime, page_no, text)`` of raw lab reports, parted by form feeds.

    A report that is not UTF-8 yields one row without page number and text.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    reports = (list_raw_files(raw_files).where((F.col("source") == "lab_reports") & F.col("path").endswith(".pdf"))
               .select("path", "subject_id"))
    return (raw_files.join(reports, "path")
            .select(F.col("path").alias("file"), "subject_id", "mtime", F.posexplode_outer(F.split(text, "\f")).alias("at", "text"))
            .select("file", "subject_id", "mtime", (F.col("at") + 1).alias("page_no"), "text"))


def _csv_rows(source: str, columns: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for file, subject, content in zip(batch["path"], batch["subject_id"], batch["content"]):
                try:
                    lines = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""))
                except UnicodeDecodeError:
                    continue
                names = [raw_name(source, name.strip()) for name in next(lines, [])]
                rows = [dict(zip(names, line)) for line in lines if line]
                yield pd.DataFrame([(file, subject, *(row.get(c) or None for c in columns)) for row in rows],
                                   columns=["export_file", "subject_id", *columns])
    return parse


def csv_rows(raw_files: DataFrame, listing: DataFrame, source: str) -> DataFrame:
    """Rows of the listed CSV files of one source, with the columns of its raw export rows.

    Columns go by header name; absent columns and empty fields are NULL, and files that are not
    UTF-8 have no rows.  Quoted fields may hold commas and line breaks, so a file is read as a whole.
    """
    columns = list(dict.fromkeys([*RAW_NAMES[source].values(), *(NUTRIENTS if source == "meals" else ())]))
    schema = ", ".join(["export_file string", "subject_id bigint", *(f"`{c}` string" for c in columns)])
    chosen = listing.where(F.col("source") == source).select("path", "subject_id")
    rows = raw_files.select("path", "content").join(chosen, "path").mapInPandas(_csv_rows(source, columns), schema)
    return rows.withColumns({c: export_number(F.col(c)) for c in NUMBERS[source]})
