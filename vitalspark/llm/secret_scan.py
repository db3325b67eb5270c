"""Find secrets and tell widely copied examples from those that only one owner has.

Patterns find candidate secrets in every text.  Their hashes are then counted over the
whole corpus by distinct repositories and owners: a value that several owners or very many
repositories hold is an example that people copy, while a varied value that a single owner holds
looks live.  Copies of one text tell nothing about who uses the value, so they count as one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.scratch import saved

# Kinds in the order in which spans that start together are listed; ``live`` marks the value
# of a candidate that looks like a working credential of one owner.
KINDS = ("assign", "access", "hex", "live")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

_FOUND = "array<struct<start: int, rank: int, end: int, from: int, to: int, value: long, varied: boolean>>"


def varied(value: str, least_bits: float = 2.5) -> bool:
    """Whether the characters are as mixed as in a generated value (entropy in bits each)."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= least_bits


def candidates(text: str | None) -> list[dict]:
    """Spans of a text in code points, each with where its value stands, the value's hash and its variety."""
    found = []
    for rank, pattern, group, least in ((0, ASSIGN, 2, 6), (1, ACCESS, 0, 20), (2, HEX, 0, 24)):
        for m in pattern.finditer(text or ""):
            value = m[group]
            if len(value) >= least:
                found.append({"start": m.start(), "rank": rank, "end": m.end(), "from": m.start(group),
                              "to": m.end(group), "value": xxhash.xxh3_64_intdigest(value) - (1 << 63),
                              "varied": varied(value)})
    return found


def scan(docs: DataFrame, repository: F.Column, owner: F.Column, id_col: str = "doc_id", text_col: str = "text",
         live_owners: int = 1, live_repositories: int = 20) -> DataFrame:
    """Secrets of every row of ``docs``: the id and ``spans``, an array in text order.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), and the number of
    ``repositories`` and ``owners`` that hold its value; equal texts count as their first owner's.
    A value held by at most ``live_owners`` owners in at most ``live_repositories`` repositories,
    and varied enough to be generated, adds a span of kind ``live`` that covers the value alone.
    Rows without an owner or repository count as one unnamed owner or repository.  Missing and
    empty texts have no spans.  Repeated rows each get their spans.
    """
    @F.pandas_udf(_FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([candidates(t) for t in batch], dtype=object)

    rows = saved(docs.select(F.col(id_col).alias("id"), repository.alias("repository"), owner.alias("owner"),
                             F.xxhash64(text_col).alias("print"), find(text_col).alias("found")).withColumn("row", F.monotonically_increasing_id()),
                 "candidates")
    each = (rows.select("row", "repository", "owner", "print", F.explode("found").alias("c"))
            .select("row", "repository", "owner", "print", "c.*"))
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    first = F.min(F.struct(name("owner").alias("owner"), name("repository").alias("repository")))
    held = (each.groupBy("value", "print").agg(first.alias("first")).select("value", "first.*").distinct()
            .groupBy("value").agg(F.count_distinct("repository").alias("repositories"),
                                  F.count_distinct("owner").alias("owners")))
    span = lambda start, rank, end: F.struct(F.col(start).alias("start"), F.lit(rank).alias("rank") if isinstance(rank, int)
                                             else F.col(rank).alias("rank"), F.col(end).alias("end"), "repositories", "owners")
    live = F.col("varied") & (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    spans = (each.join(held, "value")
             .select("row", F.explode(F.when(live, F.array(span("start", "rank", "end"), span("from", 3, "to")))
                                      .otherwise(F.array(span("start", "rank", "end")))).alias("span"))
             .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    kind = F.array(*map(F.lit, KINDS))
    return (rows.select("row", F.col("id").alias(id_col)).join(spans, "row", "left")
            .select(id_col, F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
                F.element_at(kind, s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                s["repositories"].alias("repositories"), s["owners"].alias("owners"))).alias("spans")))
