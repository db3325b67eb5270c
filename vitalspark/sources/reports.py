"""Lab report files: decoding into pages, and which reports are usable."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.text import strip

PAGE_SCHEMA = "file string, subject_id bigint, mtime timestamp_ntz, page_no int, text string, error string"


def text_pages(content: bytes) -> list[str]:
    """Default decoder: UTF-8 text with pages separated by form feeds."""
    return content.decode("utf-8").split("\f")


def _decode_batches(decoder: Callable[[bytes], list[str]]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file, subject, mtime, content in zip(batch["file"], batch["subject_id"],
                                                     batch["mtime"], batch["content"]):
                try:
                    pages = decoder(bytes(content))
                except Exception as exc:  # a bad file is dropped whole; the rest go on
                    rows.append((file, subject, mtime, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                rows.extend((file, subject, mtime, i, text, None)
                            for i, text in enumerate(pages, start=1))
            yield pd.DataFrame(rows, columns=["file", "subject_id", "mtime", "page_no", "text",
                                              "error"])
    return decode


def read_report_files(spark: SparkSession, folder: str, decoder=None,
                      glob: str = "*") -> DataFrame:
    """Every report file below ``folder`` as pages ``(file, subject_id, mtime, page_no, text, error)``.

    Files are listed and read by Spark's binaryFile source and decoded on the
    executors in Arrow batches; the subject comes from a ``subject_id=<n>``
    folder in the path.  A file the decoder cannot read yields one row with
    its error and no page.  The decoder is the only Python in the lab path;
    by default it reads UTF-8 text with form-feed page breaks, defined here so
    it travels to the executors with the task rather than needing this
    package installed there.
    """
    if decoder is None:
        def decoder(content: bytes) -> list[str]:
            return content.decode("utf-8").split("\f")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder)
             .select(F.col("path").alias("file"),
                     F.regexp_extract("path", r"subject_id=(\d+)", 1).try_cast("bigint")
                     .alias("subject_id"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("mtime"), "content"))
    return files.mapInPandas(_decode_batches(decoder), PAGE_SCHEMA)


def report_pages_scan(export_files: DataFrame, report_pages: DataFrame) -> DataFrame:
    """One row per listed report: its non-blank pages and whether it is usable.

    Listed files without pages (undecodable) and files with only blank pages
    are not usable.
    """
    listing = export_files.where(F.col("source") == "lab_reports") \
        .select(F.col("path").alias("file"), "subject_id")
    pages = (report_pages.where(F.col("text").isNotNull() & (strip(F.col("text")) != ""))
             .groupBy("file").agg(F.count(F.lit(1)).alias("pages")))
    return (listing.join(pages, "file", "left")
            .select("file", "subject_id", F.coalesce("pages", F.lit(0)).alias("pages"))
            .withColumn("usable", F.col("pages") > 0))


def require_usable(scan: DataFrame) -> DataFrame:
    """Fail when no listed report is usable; return the unusable files for the run log."""
    if scan.where(F.col("usable")).limit(1).count() == 0:
        raise RuntimeError("no usable lab report found")
    return scan.where(~F.col("usable")).select("file", "subject_id")
