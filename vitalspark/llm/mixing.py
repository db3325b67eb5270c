"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear target / source size times, a number with a
fraction.  Fractions are settled in pairs: words move at random from one document's
fraction to the other's until one of the two is whole, which keeps the expected number of
copies of each document and the total of words.  Groups of documents settle their
fractions side by side and hand on the one that is left over; those are settled in turn,
level by level, until each source has a single open fraction.  So a source's total misses
its target by less than one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.names import unused
from vitalspark.llm.scratch import saved

GROUP = 20_000
NAMES = ("size", "source_size", "target", "copies")


def word_count(text_col: str):
    """Runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size) with one row per source.

    Sources by code point, a missing name last, take the weights in turn and share the
    total by them.  No target exceeds ``most`` times its source; what is cut off goes to
    the other sources by weight.  With sources sorted by the share at which they reach
    their cap, the first that stays below it fixes the share of all that do.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    by_share = Window.orderBy("full_share", "place")
    before = by_share.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_share.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight.cast("double"))
            .withColumn("cap", F.col("source_size") * float(most))
            .withColumn("full_share", F.col("cap") / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("share", F.min_by(F.when(F.col("share") <= F.col("full_share") * (1 + 1e-12), F.col("share")),
                                          F.when(F.col("share") <= F.col("full_share") * (1 + 1e-12), F.col("full_share")))
                        .over(everything))
            .select("source", "source_size", F.least("cap", F.col("share") * F.col("weight")).alias("target")))


def settle(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractions to 0 or 1 in pairs, keeping the sum of ``size * part``; one may stay open."""
    part = part.copy()
    draws = rng.random(len(part))
    open_ = -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if open_ < 0:
            open_ = i
            continue
        a, b, p, q = size[open_], size[i], part[open_], part[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draws[i] * (up + down) < down:
            full, empty = (1 - p) * a <= up, q * b <= up
            p, q = (1.0 if full else p + up / a), (0.0 if empty else q - up / b)
        else:
            empty, full = p * a <= down, (1 - q) * b <= down
            p, q = (0.0 if empty else p - down / a), (1.0 if full else q + down / b)
        part[open_], part[i] = p, q
        open_ = open_ if 0 < p < 1 else i if 0 < q < 1 else -1
    return part


def _settle_group(seed: int, level: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        source, group = key
        # Long documents first: their fractions then close against many shorter ones, and
        # the fraction that stays open at the end is likely a short document's.
        rows = rows.sort_values(["size", "id", "print"], ascending=[False, True, True])
        rng = np.random.default_rng([seed, level, int(group), xxhash.xxh32_intdigest(source or "", source is None)])
        return rows.assign(part=settle(rows["size"].to_numpy(float), rows["part"].to_numpy(float), rng))
    return run


def _round(units: DataFrame, groups: int, seed: int) -> DataFrame:
    """Settle the fractions ``part`` of all units, level by level; ``groups``: the most of any source."""
    done, level = [], 0
    while True:
        rows = saved(units.groupBy("source", "group").applyInPandas(_settle_group(seed, level), units.schema), "settled")
        left = (F.col("part") > 0) & (F.col("part") < 1)
        if groups <= 1:
            draw = (F.abs(F.xxhash64("source", F.lit(seed)) % 1_000_003) + 0.5) / 1_000_003
            return _union([*done, rows.withColumn("part", F.when(left, (draw < F.col("part")).cast("double"))
                                                  .otherwise(F.col("part")))])
        done.append(rows.where(~left))
        units = rows.where(left).withColumn("group", F.floor(F.col("group") / GROUP))
        groups, level = -(-groups // GROUP), level + 1


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document appears in the mix.

    Returns all rows and columns of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (of the row's source, in words) and ``copies`` (0 to ``most`` rounded up);
    columns of these names are replaced.  Rows without a source form a source of their
    own.  Documents without words get the whole part of their source's rate.  Repeated rows
    are decided together.  The same input and seed give the same result.
    """
    own = docs.drop(*NAMES)
    id_, source, print_ = (unused(own, name) for name in ("_id", "_source", "_print"))
    own = own.withColumns({id_: F.col(id_col), source: F.col(source_col), print_: F.xxhash64(text_col), "size": word_count(text_col)})
    units = saved(own.groupBy(F.col(id_).alias("id"), F.col(source).alias("source"), F.col(print_).alias("print"),
                              F.col("size").alias("each")).agg((F.count("*") * F.col("size")).alias("size")), "units")
    sources = saved(targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "sources")
    groups = saved(units.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups")), "groups")
    facts = sources.join(groups.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rated = (units.join(facts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("whole", F.floor(rate))
             .withColumn("part", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
             .withColumn("group", F.abs(F.xxhash64("id", "print", F.lit(seed)) % F.col("groups"))).drop("groups"))
    most_groups = groups.agg(F.max("groups")).first()[0] or 1
    settled = (_round(rated, most_groups, seed)
               .select("id", "source", "print", "source_size", "target",
                       (F.col("whole") + F.col("part")).cast("int").alias("copies")))
    same = (F.col(f"own.{id_}").eqNullSafe(F.col("settled.id")) & F.col(f"own.{source}").eqNullSafe(F.col("settled.source"))
            & F.col(f"own.{print_}").eqNullSafe(F.col("settled.print")))
    return (own.alias("own").join(settled.alias("settled"), same)
            .select(*[F.col(f"own.{c}") for c in docs.columns if c not in NAMES],
                    "own.size", "settled.source_size", "settled.target", "settled.copies"))


def repeat(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as many times as ``copies`` says, without the figures."""
    copy = unused(mixed, "_copy")
    return (mixed.where("copies > 0")
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop(copy, *NAMES))
