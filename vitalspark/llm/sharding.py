"""Cut a corpus into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text.  A size-weighted sample of those keys gives
quantile boundaries that cut the order into ranges of similar size, every range is then
measured in full, and ranges that came out too large, as with a text that has very many
copies, are subdivided by a hash of the record's id.  The measured pieces are dealt out
to the shards, largest first, each to the shard with the fewest bytes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.scratch import saved

SAMPLES_PER_RANGE = 16
LEAST_RANGES = 4096
RANGE_BYTES = 1 << 28


def text_bytes(text_col: str):
    """UTF-8 bytes of a text plus 1 for its end; a missing text counts as empty."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def _splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Boundaries between ``ranges`` ranges, from keys drawn in proportion to size.

    Each record arrives after an exponential time of rate ``size``.  Those that arrive before a
    time set by the corpus size are a weighted sample of at most ``SAMPLES_PER_RANGE`` keys
    for each range on average, however large the corpus is.
    """
    uniform = (F.abs(F.xxhash64("id", "key", F.lit("draw")) % (1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    drawn = keyed.where(-F.log(uniform) / F.col("size") < ranges * SAMPLES_PER_RANGE / max(total, 1)).select("key").toPandas()
    keys = np.sort(drawn["key"].to_numpy(np.int64))
    step = max(1, len(keys) // ranges)
    return np.unique(keys[step::step])


def _deal(pieces: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Choose the shard and first slot of each measured piece, largest pieces first."""
    pieces = pieces.sort_values(["size", "_range", "_part"], ascending=[False, True, True])
    filled = [(0, 0, s) for s in range(shards)]
    places = []
    for size, rows in zip(pieces["size"].tolist(), pieces["n"].tolist()):
        used, first, shard = filled[0]
        places.append((shard, first))
        heapq.heapreplace(filled, (used + size, first + rows, shard))
    shard, first = zip(*places) if places else ((), ())
    return pieces[["_range", "_part"]].assign(shard=shard, _first=first)


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every record.

    All columns of ``docs`` are kept; existing ``shard`` and ``slot`` columns are
    replaced.  Sizes are ``text_bytes``.  The corpus is cut into 4,096 ranges, or one
    for each 256 MB where that is more; a range is what one task sorts, and the driver
    holds a few numbers for each.  Missing texts count as empty, missing ids share one
    hash, and an empty table gives an empty result.
    """
    own = docs.drop("shard", "slot")
    key, key_id = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.xxhash64(F.col(id_col), F.lit("part"))
    keyed = saved(own.select(key.alias("key"), key_id.alias("id"), text_bytes(text_col).alias("size")), "keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = max(LEAST_RANGES, total // RANGE_BYTES)
    splitters = _splitters(keyed, ranges, total)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(np.int64), side="right").astype(np.int32))

    ranged = keyed.withColumn("_range", range_of("key"))
    fair = max(1, total // ranges)
    sizes = ranged.groupBy("_range").agg(F.sum("size").alias("size")).where(F.col("size") > 2 * fair).toPandas()
    counts = np.ones(len(splitters) + 1, np.int64)
    counts[sizes["_range"]] = sizes["size"] // fair

    @F.pandas_udf("int")
    def part_of(found: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series((ids.to_numpy(np.int64) % counts[found.to_numpy()]).astype(np.int32))

    pieces = (ranged.withColumn("_part", part_of("_range", "id")).groupBy("_range", "_part")
              .agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas())
    places = docs.sparkSession.createDataFrame(
        _deal(pieces, shards), "_range int, _part int, shard int, _first long")
    order = Window.partitionBy("_range", "_part").orderBy("_key", "_id")
    # The record's own columns travel in a struct, so that none of them can clash with the names used here.
    placed = (own.select(F.struct("*").alias("_own"), key.alias("_key"), key_id.alias("_id"))
              .withColumn("_range", range_of("_key")).withColumn("_part", part_of("_range", "_id"))
              .withColumn("_row", F.row_number().over(order)))
    # At most two pieces for each range on average, so the table's size is known beforehand.
    return (placed.join(F.broadcast(places), ["_range", "_part"])
            .withColumn("slot", F.col("_first") + F.col("_row") - 1)
            .select("_own.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>``."""
    sharded.write.partitionBy("shard").parquet(path)
