"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row for each
text ever kept.  A new batch is reduced to one row per digest, and a sort-merge
anti-join finds the digests that the index lacks; only those rows are appended.  The
batch's digests are then looked up in the same way.  Both joins read the index bucket by
bucket and never shuffle it, so what a daily batch moves grows with the batch alone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.scratch import saved


class DigestIndex:
    """The digest index in ``folder``, which holds the table across sessions.

    ``buckets`` must be the same whenever the folder is opened.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = f"digest_index_{hashlib.md5(folder.encode()).hexdigest()}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
                      (keep_id BIGINT, group_size BIGINT, digest STRING) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{folder}'""")

    def append_new(self, batch: DataFrame) -> None:
        """Append the rows of ``batch`` (one per digest) whose digest the index lacks."""
        known = self.spark.table(self.table).select("digest")
        new = saved(batch.join(known.hint("merge"), "digest", "left_anti"), "new-digests")
        (new.select("keep_id", "group_size", "digest")
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))

    def held(self, digests: DataFrame) -> DataFrame:
        """The index rows of ``digests`` (one row each), also if two batches at once appended the same digest."""
        found = digests.select("digest").join(self.spark.table(self.table).hint("merge"), "digest")
        return (found.groupBy("digest").agg(F.min(F.struct("keep_id", "group_size")).alias("first"))
                .select("digest", "first.*"))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Judge every row of ``docs`` against the index and one another.

    Returns a row per input row: the id, ``digest`` (SHA-256 of the UTF-8 text in
    lower-case hex), ``keep_id`` (the row that stands for this text), ``group_size``
    (copies in the batch that brought the text) and ``kept``.  Texts are compared as
    they are.  Of new equal texts the greatest id stays; a text that the index held
    before keeps its first id and the new copies go.  A missing text counts as empty; a
    missing id sorts below all others.  Rows repeated with their id are copies that share
    the kept id.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"),
                             F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("digest")),
                 "digests")
    batch = saved(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "batch")
    index.append_new(batch)
    # Written, as Spark can split a text with very many copies only where two plain shuffles meet.
    return (rows.join(saved(index.held(batch), "held"), "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
