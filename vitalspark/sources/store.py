"""Writing and reading stored tables as Parquet folders."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _local(path: str) -> str:
    parsed = urlparse(path)
    return (parsed.path if parsed.scheme in ("", "file") else path).rstrip("/")


def write_table(df: DataFrame, path: str, sort_by=("subject_id",), partition_by=()) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier write there) and read it back.

    Refuses a path that ``df`` itself reads, so a merge never overwrites the
    table it merges into.  Rows are sorted within each output file by
    ``sort_by`` so Parquet min/max statistics prune later key and date
    filters.  Spark's commit protocol makes the write all-or-nothing and
    retries lost tasks, so rerunning a stopped load yields the same table.
    """
    target = _local(path)
    # Only an existing folder can be read by ``df``; listing input files (all
    # of them, on the driver) is needed only then.
    if _exists(df.sparkSession, path):
        for f in df.inputFiles():
            if _local(f).startswith(target + "/") or _local(f) == target:
                raise ValueError(f"refusing to overwrite {path}: the result reads from it")
    out = df.sortWithinPartitions(*partition_by, *sort_by) if (sort_by or partition_by) else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _exists(spark, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def subfolders(spark, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    if not _exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def committed(spark, path: str) -> bool:
    """True when a write to ``path`` finished (Spark's committer left ``_SUCCESS``)."""
    return _exists(spark, path.rstrip("/") + "/_SUCCESS")


def read_if_written(spark, path: str) -> DataFrame | None:
    """The table at ``path`` if a finished write left it there, else None."""
    return spark.read.parquet(path) if committed(spark, path) else None


def write_months(df: DataFrame, path: str, sort_by=("subject_id",), load: str | None = None) -> DataFrame:
    """Write rows that carry their ``month`` to one folder per month, and read them back.

    ``load`` names the load in a further level of folders, so that later loads can add
    files to a month without touching those that lie there.  Without rows only the
    commit marker is written.
    """
    levels = ("month", "load") if load else ("month",)
    df = df.withColumn("load", F.lit(load).cast("string")) if load else df
    # Rebalanced, a small month is one file and a large one is split over many tasks.
    df.hint("rebalance", "month").sortWithinPartitions(*levels, *sort_by).write.mode("overwrite").partitionBy(*levels).parquet(path)
    return read_months(df.sparkSession, path, df)


def read_months(spark, path: str, like: DataFrame) -> DataFrame:
    """Rows written by ``write_months``, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def publish_months(changed: DataFrame, table_path: str) -> None:
    """Put the months of ``changed`` (and loads, if it has them) in place of the same ones of a lasting table.

    ``changed`` must be written already: it is only read here, so a stopped call is repeated with
    the same result.  Spark keeps the new files aside until all of them are complete, and
    the folders of other months and loads are not touched.
    """
    levels = [c for c in ("month", "load") if c in changed.columns]
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*levels).parquet(table_path))
