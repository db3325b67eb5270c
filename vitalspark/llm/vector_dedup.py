"""Near-duplicate vectors by sorted passes over random projections.

Each pass hashes a vector to the signs of its products with random directions and sorts the
vectors by those signs, so that similar vectors often stand close together.  Neighbours
within a window are compared exactly, and the links found in all passes are united.  Every
link within a group so found is then counted exactly, block by block.  Equal vectors are
one row with a number of copies throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.components import components
from vitalspark.llm.scratch import saved

SIGNS = 62
WINDOW = 256
BLOCK = 1024


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors scaled to length 1, as bytes; those that cannot be compared are left out."""
    for batch in batches:
        scaled = []
        for vector in batch["vector"]:
            v = np.asarray(vector, np.float64)
            length = np.linalg.norm(v) if len(v) and np.isfinite(v).all() else 0.0
            scaled.append((v / length).tobytes() if 0 < length < np.inf else None)
        yield batch[["row", "label"]].assign(unit=scaled)


def _keys(passes: int, seed: int):
    """Each vector once per pass, with its sort key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["unit"].str.len()):
                vectors = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
                for turn in range(passes):
                    directions = np.random.default_rng([seed, turn, int(size)]).standard_normal((vectors.shape[1], SIGNS))
                    signs = (vectors @ directions > 0) @ (1 << np.arange(SIGNS, dtype=np.int64))
                    yield rows.assign(turn=turn, size=size, key=signs)
    return run


def _first_linked(near: np.ndarray) -> np.ndarray:
    """For each node of a link matrix, the first node of its component."""
    group = np.arange(len(near))
    while True:
        least = np.minimum(group, np.where(near, group, len(near)).min(axis=1))
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _window_links(cosine: float):
    """Links between sorted neighbours, only as many as keep connected vectors connected."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            place = rows[["turn", "size", "label"]]
            for _, part in rows.groupby((place != place.shift()).any(axis=1).cumsum()):
                vectors, ids = np.frombuffer(b"".join(part["unit"])).reshape(len(part), -1), part["row"].to_numpy()
                for at in range(0, max(1, len(part) - WINDOW), WINDOW):
                    near = vectors[at:at + 2 * WINDOW]
                    first = _first_linked(near @ near.T >= cosine)
                    linked = np.flatnonzero(first < np.arange(len(first)))
                    if len(linked):
                        yield pd.DataFrame({"a": ids[at + linked], "b": ids[at + first[linked]]})
            kept = rows.tail(WINDOW)
    return run


def _count_links(cosine: float):
    """For two blocks of one group, the number of links that each vector has to copies of others across them."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        vectors = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
        one, two = (np.flatnonzero(rows["block"] == b) for b in (low, high))
        near = vectors[one] @ vectors[two].T >= cosine
        ids, copies = rows["row"].to_numpy(), rows["copies"].to_numpy()
        if low == high:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"row": ids[one], "links": near @ copies[one]})
        return pd.DataFrame({"row": ids[np.concatenate([one, two])], "links": np.concatenate([near @ copies[two], copies[one] @ near])})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, passes: int = 12, seed: int = 0, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, in double precision.

    Returns a row per row of ``vectors``: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the least id that links lead to) and ``kept`` (whether it is that
    vector).  Rows without a label link with nothing, nor do vectors that are missing, empty,
    zero or not finite; vectors of different lengths are never linked.  Repeated rows are
    linked with one another.  More ``passes`` miss fewer links; a miss takes a pair that no
    pass brings within a window and no chain of links joins.
    """
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label")), "vectors")
    every = saved(rows.where("vector IS NOT NULL AND label IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
                  .select("row", "label", "vector").mapInPandas(_unit, "row long, label string, unit binary")
                  .where("unit IS NOT NULL").withColumn("digest", F.sha2("unit", 256)), "units")
    same = saved(every.groupBy("label", "digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "copies")
    usable = saved(every.join(same.select(F.col("first").alias("row"), "copies"), "row").select("row", "label", "unit", "copies"), "different")
    turns = usable.select("row", "label", "unit").mapInPandas(_keys(passes, seed), "row long, label string, unit binary, turn int, size int, key long")
    order = ["turn", "size", "label", "key", "row"]
    links = (turns.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInPandas(_window_links(cosine), "a long, b long"))
    group = saved(components(links), "groups")

    # Sizes and least ids are written first: Spark can split a large group only where two plain shuffles meet.
    sizes = saved(group.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "sizes")
    member = (usable.join(group, F.col("row") == F.col("node")).join(sizes, "component")
              .withColumn("block", F.abs(F.xxhash64("row") % F.col("blocks")).cast("int")))
    paired = (member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "row", "block", "unit", "copies"))
    # Dealt by all three keys, or the blocks of a group would stay in the one task that its join put them in.
    counts = (paired.repartition("component", "low", "high").groupBy("component", "low", "high")
              .applyInPandas(_count_links(cosine), "row long, links long")
              .groupBy("row").agg(F.sum("links").alias("n_links")))

    # Every row takes what was found for its vector, and its own copies are linked with it too.
    found = saved(same.join(group, F.col("first") == F.col("node"), "left").join(counts, F.col("first") == F.col("row"), "left")
                  .select("label", "digest", F.coalesce("component", "first").alias("group"),
                          (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links")), "found")
    placed = saved(rows.select("row", "id").join(every.join(found, ["label", "digest"]).select("row", "group", "n_links"), "row", "left")
                   .select("id", F.coalesce("group", "row").alias("group"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")), "placed")
    least = saved(placed.groupBy("group").agg(F.min("id").alias("component_id")), "least")
    return (placed.join(least, "group")
            .select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
