"""The scheduled refresh: newest exports and all reports into the stored tables.

Each load picks every subject's newest CSV of its source, skips subjects
whose header lacks required columns, turns the file's rows into a daily
batch and merges the batch into the stored table by (subject_id, date).  Only
the months that the batch touches are written, to a new folder; the merged
table reads all others from where they lie.  Each returns a per-subject report
of inserted and updated days and unparsable dates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators import daily, labs, loads
from vitalspark.schemas import (ACTIVITY_TABLE, ACTIVITY_TYPES, BODY_TABLE, BODY_TYPES,
                                NUTRITION_TABLE, NUTRITION_TYPES)
from vitalspark.sources.exports import header_ok, latest_export_scan
from vitalspark.sources.store import write_months, write_table


@dataclass
class LoadResult:
    """What one load produced: its report, the merged table and skipped subjects.

    ``changed`` holds the rows that were written, by month: whole months of a daily table, new rows of
    the lab table.
    """
    report: DataFrame
    table: DataFrame
    changed: DataFrame | None = None
    skipped: DataFrame | None = None
    warnings: DataFrame | None = None


def _stamp(load_ts) -> Column:
    return F.lit(load_ts).cast("timestamp_ntz")


def _chosen_files(export_files: DataFrame, source: str, keys) -> tuple[DataFrame, DataFrame]:
    newest = latest_export_scan(export_files, (source,), keys)
    ok = header_ok(F.col("source"), F.col("header"))
    return newest.where(ok), newest.where(~ok)


def _date_report(staged: DataFrame, keys) -> DataFrame:
    """Per subject: rows of the chosen file whose date does not parse.

    Read from the staged batch, whose NULL-date group holds the bad rows.  A
    file with rows but no good date stops the load: the check is a
    ``raise_error`` evaluated with the report, so it fires before the merged
    table is written.
    """
    bad = F.sum(F.when(F.col("date").isNull(), F.col("_rows")).otherwise(0))
    stats = staged.groupBy(*keys).agg(F.sum("_rows").alias("rows"), bad.alias("bad_dates"))
    fail = (F.col("rows") > 0) & (F.col("bad_dates") == F.col("rows"))
    return stats.select(*keys, F.when(fail, F.raise_error(F.concat(
        F.lit("export has rows but no parsable date, subject "),
        F.col(keys[0]).cast("string")))).otherwise(F.col("bad_dates")).alias("bad_dates"))


def _report(chosen: DataFrame, counts: DataFrame, dates: DataFrame, keys) -> DataFrame:
    return (chosen.select(*keys).join(counts.drop("table_name"), list(keys), "left")
            .join(dates, list(keys), "left")
            .select(*keys, *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("inserted", "updated", "bad_dates"))))


def stored_columns(store: DataFrame, types: dict[str, str]) -> DataFrame:
    """The stored columns, and the month folders of a table that lies in them."""
    return loads.conform(store, types, keep=[c for c in ("month",) if c in store.columns])


def _load_daily(chosen, staged, store, types, load_ts, table_name, out_path, keys) -> LoadResult:
    """Merge a staged daily batch into ``store``; report; write when ``out_path``.

    ``staged`` is the chosen files' daily rollup with a ``_rows`` count and a
    NULL-date group of unparsable rows.  It is written first (it is small:
    one row per subject and day), so the raw rows are read once and the
    report, the merge and any warnings all start from the written batch.
    """
    if out_path:
        staged = write_table(staged, out_path.rstrip("/") + "_batch", (*keys, "date"))
    batch = loads.conform(staged.where(F.col("date").isNotNull()), types,
                          {"created_at": _stamp(load_ts)})
    counts = loads.upsert_counts(store, batch, table_name, (*keys, "date"), keys)
    report = _report(chosen, counts, _date_report(staged, keys), keys)
    if not out_path:
        return LoadResult(report, loads.upsert(store.drop("month"), batch, (*keys, "date")))
    # Write the small report first: a failed date check stops the load
    # here, before the merged months are written.
    report = write_table(report, out_path.rstrip("/") + "_report")
    changed = write_months(loads.changed_months(store, batch, (*keys, "date")), out_path, (*keys, "date"))
    return LoadResult(report, loads.with_changes(store, changed), changed)


def refresh_nutrition(export_files: DataFrame, meal_log: DataFrame, store: DataFrame, load_ts,
                      out_path: str | None = None, keys=("subject_id",)) -> LoadResult:
    """Newest meal export per subject into the stored daily nutrition table."""
    chosen, skipped = _chosen_files(export_files, "meals", keys)
    per_file = daily.nutrition_daily_of(meal_log, keys, ("export_file",), keep_bad=True)
    staged = daily.rows_of_files(per_file, chosen, keys).drop("export_file")
    store = stored_columns(loads.evolve_nutrition_schema(store), NUTRITION_TYPES)
    result = _load_daily(chosen, staged, store, NUTRITION_TYPES, load_ts, NUTRITION_TABLE,
                         out_path, keys)
    result.skipped = skipped
    return result


def refresh_activity(export_files: DataFrame, workout_log: DataFrame, store: DataFrame, load_ts,
                     out_path: str | None = None, keys=("subject_id",)) -> LoadResult:
    """Newest workout export per subject into the stored daily activity table."""
    chosen, skipped = _chosen_files(export_files, "workouts", keys)
    per_file = daily.activity_daily_of(workout_log, (*keys, "export_file"), keep_bad=True)
    staged = daily.rows_of_files(per_file, chosen, keys).drop("export_file")
    result = _load_daily(chosen, staged, stored_columns(store, ACTIVITY_TYPES), ACTIVITY_TYPES,
                         load_ts, ACTIVITY_TABLE, out_path, keys)
    result.skipped = skipped
    return result


def refresh_body(export_files: DataFrame, scale_readings: DataFrame, store: DataFrame, load_ts,
                 out_path: str | None = None, keys=("subject_id",),
                 weight_bounds=(140.0, 300.0), fat_bounds=(3.0, 25.0)) -> LoadResult:
    """Newest scale export per subject, one reading per day, into the body table.

    Readings outside plausible weight or body-fat bounds are listed in
    ``warnings`` and still load unchanged.
    """
    chosen, skipped = _chosen_files(export_files, "scale", keys)
    staged = daily.body_latest_per_day_of(scale_readings, keys, keep_bad=True, files=chosen)
    result = _load_daily(chosen, staged, stored_columns(store, BODY_TYPES), BODY_TYPES, load_ts,
                         BODY_TABLE, out_path, keys)
    result.skipped = skipped
    if out_path:
        staged = staged.sparkSession.read.parquet(out_path.rstrip("/") + "_batch")
    result.warnings = daily.body_outliers(staged.where(F.col("date").isNotNull()),
                                          weight_bounds, fat_bounds, keys)
    if out_path:
        result.warnings = write_table(result.warnings, out_path.rstrip("/") + "_outliers")
    return result


def refresh_labs(report_pages: DataFrame, store: DataFrame, load_ts,
                 out_path: str | None = None, strict: bool = False) -> LoadResult:
    """Every report page parsed and the results not yet stored inserted.

    The report gives per subject the rows inserted, skipped (already stored
    or repeated within the batch) and rejected by a constraint.  With ``out_path``
    the pages are parsed once and only new results are written, in folders named for
    the load; the stored ones are never written again.
    """
    batch = loads.parsed_to_stored(labs.parse_lab_reports(report_pages, strict), load_ts)
    if out_path:
        batch = write_table(batch, out_path.rstrip("/") + "_batch", ("subject_id", "test_date"))
    new, counts = loads.new_labs(store, batch)
    if out_path:
        counts = write_table(counts, out_path.rstrip("/") + "_report")
        new = write_months(new, out_path, ("subject_id", "test_date"), load=re.sub(r"\W", "-", str(load_ts)))
    stored = store.drop("month", "load")
    return LoadResult(counts, stored.unionByName(new.select(*stored.columns)), new)


def require_results(lab_report: DataFrame) -> None:
    """Fail if no lab report gave any result, loaded or not."""
    if lab_report.isEmpty():
        raise RuntimeError("no lab report yields a result")
