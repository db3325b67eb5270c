"""Keyed loads into the stored tables: conform, merge, count, constrain.

A merge never updates files in place: it returns the merged DataFrame and
the caller writes it to a new location (``sources.store``).  Replaying the
same batch gives the same table, so a load that stops half-way is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.numbers import round_to_int
from vitalspark.schemas import (DEFAULT_LAB_NAME, LAB_OPTIONAL_TEXTS, LAB_TYPES, LATER_NUTRIENTS,
                                NUTRITION_TYPES)


def conform(df: DataFrame, types: dict[str, str], defaults: dict[str, Column] | None = None,
            keep=()) -> DataFrame:
    """Exactly the stored columns, in stored order, with stored types.

    Integer columns are rounded half away from zero (never truncated); absent
    columns are NULL unless ``defaults`` gives a value.  ``keep`` names extra
    columns carried after the stored ones.
    """
    defaults = defaults or {}
    cols = []
    for name, typ in types.items():
        if name in defaults:
            c = defaults[name]
        elif name in df.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        c = round_to_int(c) if typ == "int" else c.cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols, *keep)


def conform_nutrition_schema(daily: DataFrame, load_ts) -> DataFrame:
    """A daily nutrition batch in the stored table's layout, stamped ``load_ts``."""
    return conform(daily, NUTRITION_TYPES, {"created_at": F.lit(load_ts).cast("timestamp_ntz")})


def evolve_nutrition_schema(nutrition: DataFrame, added=LATER_NUTRIENTS) -> DataFrame:
    """The stored table with every later-added nutrient column present (NULL where
    absent).  Existing values are kept; applying it again changes nothing."""
    out = nutrition
    for name in added:
        col = F.col(name) if name in nutrition.columns else F.lit(None)
        out = out.withColumn(name, col.cast("double"))
    return out


def upsert(store: DataFrame, batch: DataFrame, keys=("subject_id", "date")) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    Batch rows replace stored rows of the same key wholesale, NULLs included.
    The anti join shuffles both sides on the key once; the batch must hold
    one row per key.
    """
    kept = store.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*store.columns))


def month_of(date: str = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def _in_months(table: DataFrame, months: list[str], date: str) -> Column:
    """Whether a row is of these months; decided by folder where the table lies in months."""
    return (F.col("month") if "month" in table.columns else month_of(date)).isin(months)


def _months(batch: DataFrame, date: str) -> list[str]:
    """The months of a batch: as many as the calendar has between its dates, however many rows."""
    return [r[0] for r in batch.select(month_of(date)).where(F.col(date).isNotNull()).distinct().collect()]


def changed_months(store: DataFrame, batch: DataFrame, keys=("subject_id", "date"), date: str = "date") -> DataFrame:
    """The stored months that a batch touches, with the batch merged in and their ``month``.

    Only these months are read.  ``with_changes`` puts them in place of the stored ones.
    """
    touched = store.where(_in_months(store, _months(batch, date), date)).drop("month")
    return upsert(touched, batch, keys).withColumn("month", month_of(date))


def with_changes(store: DataFrame, changed: DataFrame, date: str = "date") -> DataFrame:
    """The merged table: changed months from ``changed``, all others from where the store lies."""
    months = [r[0] for r in changed.select("month").distinct().collect()]
    kept = store.where(~_in_months(store, months, date)).drop("month")
    return kept.unionByName(changed.select(*kept.columns))


def upsert_counts(store: DataFrame, batch: DataFrame, table_name: str,
                  keys=("subject_id", "date"), subject=("subject_id",)) -> DataFrame:
    """Per subject: batch keys new to the store and keys already stored.

    An identical stored row still counts as updated.  inserted + updated is
    the number of batch rows.
    """
    stored = store.select(*keys).distinct().withColumn("_stored", F.lit(True))
    marked = batch.select(*keys).join(stored, list(keys), "left")
    return (marked.groupBy(*subject)
            .agg(F.count_if(F.col("_stored").isNull()).alias("inserted"),
                 F.count_if(F.col("_stored").isNotNull()).alias("updated"))
            .select(*subject, F.lit(table_name).alias("table_name"), "inserted", "updated"))


# Lab row rules, checked in this order; the first broken one is the reason.
LAB_NOT_NULL = ("test_date", "panel_name", "test_name")
LAB_MAX_LENGTH = (("panel_name", 255), ("test_name", 255), ("result_text", 255),
                  ("lab_name", 255), ("result_flag", 10), ("result_unit", 50),
                  ("reference_range_text", 500))


def lab_reject_reason(df: DataFrame) -> Column:
    reason = F.lit(None).cast("string")
    rules = [(F.col(c).isNull(), f"null:{c}") for c in LAB_NOT_NULL if c in df.columns]
    rules += [(F.length(F.col(c)) > n, f"length:{c}") for c, n in LAB_MAX_LENGTH if c in df.columns]
    for broken, label in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


def lab_constraint_rejects(labs: DataFrame) -> DataFrame:
    """Lab rows breaking a not-null or length rule, with the first broken rule."""
    return (labs.withColumn("reason", lab_reject_reason(labs)).where(F.col("reason").isNotNull())
            .select("subject_id", "test_date", "test_name", "reason"))


def split_constraints(labs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that keep every rule, rows set aside with their reason)."""
    marked = labs.withColumn("reason", lab_reject_reason(labs))
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def normalize_lab_results(labs: DataFrame, texts=LAB_OPTIONAL_TEXTS) -> DataFrame:
    """Lab rows ready to load: optional texts '' instead of NULL, flag never NULL."""
    out = labs.drop("created_at")
    for t in texts:
        out = out.withColumn(t, F.coalesce(F.col(t), F.lit("")))
    out = out.withColumn("is_abnormal", F.coalesce(F.col("is_abnormal"), F.lit(False)))
    return out.orderBy("subject_id", "test_date", "test_name")


LAB_KEY = ("subject_id", "test_date", "test_name")


def parsed_to_stored(parsed: DataFrame, load_ts, lab_name: str = DEFAULT_LAB_NAME) -> DataFrame:
    """Parsed results in the stored lab layout, keeping their line position.

    Optional texts except notes become '' (notes are never parsed and stay
    NULL); ``lab_name`` and ``created_at`` take their defaults.
    """
    out = parsed
    for t in ("result_text", "result_flag", "result_unit", "reference_range_text"):
        out = out.withColumn(t, F.coalesce(F.col(t), F.lit("")))
    return conform(out, LAB_TYPES, {"lab_name": F.lit(lab_name),
                                    "created_at": F.lit(load_ts).cast("timestamp_ntz")},
                   keep=("file", "page_no", "line_no"))


def new_labs(store: DataFrame, batch: DataFrame, keys=LAB_KEY,
             order=("file", "page_no", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The results of a batch that an insert-only load adds: (new rows with their ``month``, counts).

    Stored rows always win, then the batch's first row.  ``batch`` is in stored layout plus
    the ``order`` columns that say which row of a key came first; it is read more than once,
    so write it first if it is costly.  Rows breaking a constraint are set aside first, so a
    later valid row of the same key still loads.  Of the store only the key columns of the
    batch's months are read.  Counts per subject: inserted, skipped as duplicates, rejected.

    The first row per key is a grouped ``min_by``, which aggregates partially
    before the shuffle, so a key repeated many times costs one row per task.
    """
    accepted, rejected = split_constraints(batch)
    stored_cols = [c for c in store.columns if c not in ("month", "load")]
    first = (accepted.groupBy(*keys)
             .agg(F.min_by(F.struct(*[c for c in stored_cols if c not in keys]),
                           F.struct(*order)).alias("r"), F.count(F.lit(1)).alias("_copies"))
             .select(*keys, "r.*", "_copies"))
    looked_up = store.where(_in_months(store, _months(batch, "test_date"), "test_date"))
    marked = first.join(looked_up.select(*keys).distinct().withColumn("_stored", F.lit(True)), list(keys), "left")
    new = F.col("_stored").isNull()
    counts = (marked.groupBy("subject_id")
              .agg(F.count_if(new).alias("inserted"), (F.sum("_copies") - F.count_if(new)).alias("skipped"))
              .join(rejected.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rejected")),
                    "subject_id", "full")
              .select("subject_id", F.coalesce("inserted", F.lit(0)).alias("inserted"),
                      F.coalesce("skipped", F.lit(0)).alias("skipped"),
                      F.coalesce("rejected", F.lit(0)).alias("rejected")))
    return marked.where(new).select(*stored_cols).withColumn("month", month_of("test_date")), counts


def insert_new_labs(store: DataFrame, batch: DataFrame, keys=LAB_KEY,
                    order=("file", "page_no", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The stored results with the batch's new ones (see ``new_labs``), and the counts."""
    new, counts = new_labs(store, batch, keys, order)
    return store.unionByName(new.select(*store.columns)), counts
