"""Parsing of the date and time texts found in exports and report names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The accepted date forms, whole text only (after trimming):
#   yyyy-MM-dd | M/d/yyyy | yyyy-MM-dd HH:mm:ss | MMMM d, yyyy h:mm:ss a
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$"
SCALE_TIME = r"^([A-Za-z]+) (\d{1,2}), (\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])$"


# White space trimmed from date texts before matching.
EDGE_SPACE = " \t\r\n\f\x0b"


def parse_export_time(col: Column) -> Column:
    """Wall-clock timestamp of an export's date text, NULL when it is bad.

    A regex on the whole (trimmed) text picks the form, then a strict,
    time-zone free parser reads it: ISO texts are cast to ``timestamp_ntz``,
    ``M/d/yyyy`` goes through ``try_to_date``, and the smart-scale form takes
    its day from ``try_to_date`` and its clock time from the matched parts.
    Days and times that do not exist (``2025-02-30``, month 13, hour 24,
    ``13:00:00 PM``) give NULL, as do empty and NULL texts.  Each branch is
    a handful of native calls, cheap enough to repeat where Catalyst copies
    the expression into a pushed-down filter.
    """
    s = F.btrim(col, F.lit(EDGE_SPACE))
    iso = s.try_cast("timestamp_ntz")
    us = F.try_to_date(s, "M/d/yyyy").cast("timestamp_ntz")
    day = F.try_to_date(F.regexp_extract(s, r"^(\S+ \d{1,2}, \d{4}) ", 1), "MMMM d, yyyy")
    hour12 = F.regexp_extract(s, SCALE_TIME, 4).try_cast("int")
    pm = F.upper(F.regexp_extract(s, SCALE_TIME, 7)) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    scale = F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour,
                                     F.regexp_extract(s, SCALE_TIME, 5).try_cast("int"),
                                     F.regexp_extract(s, SCALE_TIME, 6).try_cast("int"))
    return (F.when(s.rlike(ISO_DATE) | s.rlike(ISO_TIME), iso)
            .when(s.rlike(US_DATE), us)
            .when(s.rlike(SCALE_TIME), scale))


def iso_date_text(y: Column, m: Column, d: Column) -> Column:
    """``yyyy-MM-dd`` text of integer parts; NULL for years outside 1..9999."""
    return F.when(y.between(1, 9999), F.format_string("%04d-%02d-%02d", y, m, d))


def file_stem(path: Column) -> Column:
    """File name without its folder and without its last extension."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


# A report stem whose underscore-separated parts two to four are all digits:
# ``<x>_<M>_<D>_<Y>`` with any further ``_`` parts after them.
REPORT_STEM = r"^[^_]*_([0-9]+)_([0-9]+)_([0-9]+)(?:_.*)?$"


def date_from_stem(stem: Column) -> Column:
    """Test date written as ``<x>_<M>_<D>_<Y>`` in a report's file stem, else NULL.

    A year under 50 means 20xx, 50 to 99 means 19xx, larger years are taken
    as they are; impossible dates give NULL.
    """
    m, d, y = (F.regexp_extract(stem, REPORT_STEM, i).try_cast("int") for i in (1, 2, 3))
    year = F.when(y < 50, y + 2000).when(y < 100, y + 1900).otherwise(y)
    return F.when(stem.rlike(REPORT_STEM), iso_date_text(year, m, d)).try_cast("date")
