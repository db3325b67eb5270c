"""Keep the daily nutrition table current while meal export rows stream in.

Meal rows arrive as files (one or more per export) in a folder read with
``readStream``.  Each micro-batch is merged into the maintained table in
``foreachBatch``:

* rows of exports that a load would not accept (not ``.csv``, required
  header columns missing, unknown file) are dropped; rows with unparsable
  dates are counted into a rejects table;
* rows are summed per subject, day and export file, keeping exact calorie
  sums, and the newest file per day (greatest ``(mtime, path)``) is taken;
* each day of the table keeps the row of the newest file seen so far: a
  newer file replaces it, more rows of the same file add to it, and rows of
  an older file change nothing, whatever order files arrive in.

The maintained table is split into hash buckets of subjects.  A micro-batch
reads the latest version of only the buckets its rows touch, merges, and
writes those buckets as its own version (``batches/batch=<id>/bucket=<b>``),
so its cost follows the batch, not the table.  It reads only versions older
than itself, so a replayed batch rewrites the same version; the stream
checkpoint records which files were consumed, so a restart neither loses nor
repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.dates import parse_export_time
from vitalspark.functions.numbers import EXACT, round_to_int
from vitalspark.plans.history import qualifying_meal_files
from vitalspark.schemas import NUTRIENTS
from vitalspark.sources.store import write_table

_SUMS = ("calories_exact", *NUTRIENTS, "meal_count")


BUCKETS = 64
# Exports are small, and a batch has a cost of its own: counted in files, a backlog would take thousands of batches.
BATCH_BYTES = 1 << 30


def bucket_of(subject) -> Column:
    return F.pmod(F.xxhash64(subject), F.lit(BUCKETS)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids whose version write finished (has ``_SUCCESS``), ascending."""
    jvm, root, fs = _fs(spark, os.path.join(table_dir, "batches"))
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_bucket_paths(spark: SparkSession, table_dir: str, below: int | None = None,
                         buckets=None) -> list[str]:
    """Folder of the newest committed version of each bucket (optionally older than ``below``)."""
    jvm, _, fs = _fs(spark, table_dir)
    latest: dict[int, str] = {}
    for batch_id in _committed_batches(spark, table_dir):
        if below is not None and batch_id >= below:
            continue
        folder = os.path.join(table_dir, "batches", f"batch={batch_id}")
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                b = int(name.split("=", 1)[1])
                if buckets is None or b in buckets:
                    latest[b] = os.path.join(folder, name)
    return [latest[b] for b in sorted(latest)]


def _file_days(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per subject, day and accepted file: exact sums of the arriving rows."""
    accepted = rows.join(files.select("subject_id", F.col("path").alias("export_file"), "mtime"),
                         ["subject_id", "export_file"])
    day = F.to_date(parse_export_time(F.col("date")))
    good = accepted.withColumn("date", day).where(F.col("date").isNotNull())
    return good.groupBy("subject_id", "date", "export_file", "mtime").agg(
        F.sum(F.col("calories").cast(EXACT)).alias("calories_exact"),
        *(F.sum(n).alias(n) for n in NUTRIENTS), F.count("meal").alias("meal_count"))


def merge_file_days(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge per-file day sums into the maintained rows by the newest-file rule."""
    cols = ["source_file", "mtime", *_SUMS]
    pick = F.max_by(F.struct(F.col("export_file").alias("source_file"), "mtime", *_SUMS),
                    F.struct("mtime", "export_file"))
    newest = incoming.groupBy("subject_id", "date").agg(pick.alias("r")).select(
        "subject_id", "date", "r.*")
    if current is None:
        return newest.select("subject_id", "date", *(F.col(c) for c in cols))
    old = current.select("subject_id", "date", *(F.col(c).alias("o_" + c) for c in cols))
    new = newest.select("subject_id", "date", *(F.col(c).alias("n_" + c) for c in cols))
    both = old.join(new, ["subject_id", "date"], "full")
    newer = (F.col("o_mtime").isNull() | (F.col("n_mtime") > F.col("o_mtime"))
             | ((F.col("n_mtime") == F.col("o_mtime")) & (F.col("n_source_file") > F.col("o_source_file"))))
    same = (F.col("n_mtime") == F.col("o_mtime")) & (F.col("n_source_file") == F.col("o_source_file"))
    has_new = F.col("n_mtime").isNotNull()

    def pick_col(c):
        if c in ("source_file", "mtime"):
            return F.when(has_new & newer, F.col("n_" + c)).otherwise(F.col("o_" + c))
        added = F.coalesce(F.col("o_" + c), F.lit(0)) + F.coalesce(F.col("n_" + c), F.lit(0))
        return (F.when(has_new & same, F.when(F.col("o_" + c).isNull() & F.col("n_" + c).isNull(),
                                              F.lit(None)).otherwise(added))
                .when(has_new & newer, F.col("n_" + c)).otherwise(F.col("o_" + c)))

    # Every version keeps the same column types, whatever the arithmetic.
    types = {"source_file": "string", "mtime": "timestamp_ntz", "calories_exact": EXACT,
             "meal_count": "bigint", **{n: "double" for n in NUTRIENTS}}
    return both.select("subject_id", "date", *(pick_col(c).cast(types[c]).alias(c) for c in cols))


def maintained_view(state: DataFrame) -> DataFrame:
    """The maintained rows in the daily nutrition layout (plus ``source_file``)."""
    return state.select(
        "subject_id", "date", "source_file",
        round_to_int(F.coalesce(F.col("calories_exact"), F.lit(0).cast(EXACT))).alias("calories"),
        *(F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in NUTRIENTS),
        F.coalesce(F.col("meal_count"), F.lit(0)).cast("int").alias("meal_count"))


def start_meal_stream(spark: SparkSession, source_dir: str, schema, export_files: DataFrame,
                      folder: str, max_files_per_trigger: int | None = None):
    """Start the stream; ``folder`` holds the table versions, rejects and checkpoint.

    A micro-batch takes up to ``BATCH_BYTES`` of new files, or ``max_files_per_trigger`` files if given.
    """
    files = qualifying_meal_files(export_files)
    table_dir = os.path.join(folder, "table")
    rejects_dir = os.path.join(folder, "rejects")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.join(files.select("subject_id", F.col("path").alias("export_file")),
                          ["subject_id", "export_file"], "left_semi")
        bad = rows.where(parse_export_time(F.col("date")).isNull()) \
            .groupBy("subject_id", "export_file").agg(F.count(F.lit(1)).alias("bad_dates"))
        write_table(bad, os.path.join(rejects_dir, f"batch={batch_id}"), sort_by=None)
        incoming = write_table(_file_days(rows, files).withColumn("bucket", bucket_of(F.col("subject_id"))),
                               os.path.join(folder, "incoming", f"batch={batch_id}"), sort_by=None)
        touched = {r["bucket"] for r in incoming.select("bucket").distinct().collect()}
        paths = _latest_bucket_paths(session, table_dir, below=batch_id, buckets=touched)
        current = session.read.parquet(*paths) if paths else None
        merged = merge_file_days(current, incoming.drop("bucket"))
        # Rebalanced, so that a bucket is one file, or a few if it is large, not one from every task.
        write_table(merged.withColumn("bucket", bucket_of(F.col("subject_id"))).hint("rebalance", "bucket"),
                    os.path.join(table_dir, "batches", f"batch={batch_id}"),
                    ("subject_id", "date"), partition_by=("bucket",))

    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source_dir)
    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())


def maintained_table(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained daily table: the newest version of every bucket."""
    paths = _latest_bucket_paths(spark, os.path.join(folder, "table"))
    if not paths:
        raise RuntimeError("the stream has not finished a batch yet")
    return maintained_view(spark.read.parquet(*paths))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected for bad dates, per subject and export file, over all batches."""
    return (spark.read.parquet(os.path.join(folder, "rejects"))
            .groupBy("subject_id", "export_file").agg(F.sum("bad_dates").alias("bad_dates")))
