"""Column expressions for the lines of a lab report.

Each line is read by fixed rules: panel headers, boilerplate to skip, the
``Reference Range:`` split, a trailing number with an optional H/L flag, a
trailing flag or upper-case word, range bounds and a unit from a fixed list.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import any_contains, count_of, strip

# Panel names: a line longer than 5 characters whose upper case contains one
# of these plain substrings is a panel header.
PANEL_KEYWORDS = (
    "LIPID PANEL", "COMPREHENSIVE METABOLIC PANEL", "CBC (INCLUDES DIFF/PLT)", "TSH+FREE T4",
    "TSH W/REFLEX", "HEMOGLOBIN A1C", "INSULIN", "ZINC", "VITAMIN B12/FOLATE", "URINALYSIS",
    "HIV", "MEASLES", "MUMPS", "RUBELLA", "MMR",
)
HEADER_MIN_LENGTH = 6
NO_PANEL = "Uncategorized"

# Boilerplate: lines starting with these (case-sensitive) are skipped.  A
# caller adds e.g. the patient's printed name.
SKIP_PREFIXES = ("Analyte", "DOB:", "Value", "Report", "Sex:", "Phone:")
# Lines whose lower case contains one of these are links and comments.
SKIP_FRAGMENTS = ("http", "guidelines", "control in", "standards of")
RESULT_MIN_LENGTH = 10
RANGE_MARKER = "Reference Range:"

# Units looked up in the range text; the leftmost occurrence wins and, at
# one position, the earlier entry.
UNITS = ("mg/dL", "g/dL", "mmol/L", "mIU/L", "uIU/mL", "pg/mL", "ng/dL", "ng/mL", "mcg/dL",
         "U/L", "%", "Thousand/uL", "Million/uL", "cells/uL", "fL", "pg", "AU/mL", "Index")

NUMBER = r"[0-9]+\.?[0-9]*"
# A trailing number, optional spaces, an optional H or L, optional spaces.
NUMERIC_RESULT = rf"({NUMBER})\s*([HL]?)\s*$"
TRAILING_FLAG = r"([HL])\s*$"
STRICT_TRAILING_FLAG = r"(?:^|\s)([HL])\s*$"
RANGE_BOTH = rf"({NUMBER})\s*-\s*({NUMBER})"
RANGE_LOW = rf">\s*(?:OR\s*=\s*)?({NUMBER})"
RANGE_HIGH = rf"<\s*=?\s*({NUMBER})"
UNIT_PATTERN = "(" + "|".join(re.escape(u) for u in UNITS) + ")"
BARE_NUMBER = rf"^{NUMBER}$"


def is_header(line: Column, strict: bool = False) -> Column:
    """A panel header line.  ``strict`` never takes a result line for one."""
    out = (F.length(line) >= HEADER_MIN_LENGTH) & any_contains(F.upper(line), PANEL_KEYWORDS)
    if strict:
        out = out & ~line.contains(RANGE_MARKER)
    return out


def is_result_candidate(line: Column, skip_prefixes=SKIP_PREFIXES) -> Column:
    """Long enough, not boilerplate, and holding the range marker exactly once."""
    lower = F.lower(line)
    skip = F.lit(False)
    for p in skip_prefixes:
        skip = skip | line.startswith(p)
    return ((F.length(line) >= RESULT_MIN_LENGTH) & ~skip & ~any_contains(lower, SKIP_FRAGMENTS)
            & (count_of(line, RANGE_MARKER) == 1))


def split_at_marker(line: Column) -> tuple[Column, Column]:
    """(test part, range part) of a result line, each stripped."""
    parts = F.split(line, re.escape(RANGE_MARKER), -1)
    return strip(F.element_at(parts, 1)), strip(F.element_at(parts, 2))


def number_text(value: Column) -> Column:
    """A double as its shortest decimal with at least one digit after the point."""
    text = value.cast("string")
    # Very large and very small doubles print with an exponent; decimals don't.
    large = F.coalesce(F.regexp_replace(text.try_cast("decimal(38,9)").cast("string"), r"(\.\d+?)0+$", "$1"),
                       F.concat(text.try_cast("decimal(38,0)").cast("string"), F.lit(".0")))
    tiny = F.regexp_replace(text.try_cast("decimal(38,37)").cast("string"), "0+$", "")
    return F.when(~text.contains("E"), text).otherwise(F.coalesce(F.when(F.abs(value) < 1, tiny), large, text))


def numeric_result(test_info: Column) -> dict[str, Column]:
    """Name, value, flag and text of a test part ending in a number."""
    value = F.regexp_extract(test_info, NUMERIC_RESULT, 1).try_cast("double")
    flag = F.nullif(F.regexp_extract(test_info, NUMERIC_RESULT, 2), F.lit(""))
    text = F.concat_ws(" ", number_text(value), flag)
    return {"matched": test_info.rlike(NUMERIC_RESULT),
            "test_name": strip(F.regexp_replace(test_info, NUMERIC_RESULT, "")),
            "result_value": value, "result_flag": flag, "result_text": text}


def text_result(test_info: Column, strict: bool = False) -> dict[str, Column]:
    """Name, flag and text of a test part without a trailing number.

    A trailing H or L is the flag.  Otherwise, with two or more words, a last
    word under 20 characters with a capital and no lower-case letter is the
    result text.  ``strict`` only takes a flag that is a word of its own.
    """
    flag_pattern = STRICT_TRAILING_FLAG if strict else TRAILING_FLAG
    flagged = test_info.rlike(flag_pattern)
    flag = F.regexp_extract(test_info, flag_pattern, 1)
    flag_name = strip(F.regexp_replace(test_info, r"\s*[HL]\s*$", ""))
    words = F.split(test_info, r"\s+")
    last = F.element_at(words, -1)
    worded = ((F.size(words) >= 2) & (F.length(last) < 20) & (F.upper(last) == last)
              & (F.lower(last) != last))
    word_name = F.array_join(F.slice(words, 1, F.size(words) - 1), " ")
    return {"matched": flagged | worded,
            "test_name": F.when(flagged, flag_name).otherwise(word_name),
            "result_flag": F.when(flagged, flag),
            "result_text": F.when(~flagged, last)}


def range_low(ref: Column) -> Column:
    return (F.when(ref.rlike(RANGE_BOTH), F.regexp_extract(ref, RANGE_BOTH, 1))
            .when(ref.rlike(RANGE_LOW), F.regexp_extract(ref, RANGE_LOW, 1))).try_cast("double")


def range_high(ref: Column) -> Column:
    return (F.when(ref.rlike(RANGE_BOTH), F.regexp_extract(ref, RANGE_BOTH, 2))
            .when(ref.rlike(RANGE_LOW), F.lit(None))
            .when(ref.rlike(RANGE_HIGH), F.regexp_extract(ref, RANGE_HIGH, 1))).try_cast("double")


def result_unit(ref: Column) -> Column:
    """Leftmost known unit in the range text, NULL if none."""
    return F.nullif(F.regexp_extract(ref, UNIT_PATTERN, 1), F.lit(""))


def abnormal(flag: Column) -> Column:
    """Abnormal exactly when flagged H or L; the range is never consulted."""
    return F.coalesce(flag.isin("H", "L"), F.lit(False))


def value_and_flag(cell: Column) -> dict[str, Column]:
    """Number, flag and text of a bare result cell such as ``105.0 H``."""
    empty = cell.isNull() | (cell == "")
    text = strip(cell)
    flag = F.regexp_extract(text, TRAILING_FLAG, 1)
    rest = strip(F.regexp_replace(text, r"\s*[HL]\s*$", ""))
    value = F.when(rest.rlike(BARE_NUMBER), rest.try_cast("double"))
    return {"value": F.when(~empty, value), "flag": F.when(~empty, F.nullif(flag, F.lit(""))),
            "text": F.when(~empty, text)}
