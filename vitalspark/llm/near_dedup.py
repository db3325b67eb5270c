"""Near-duplicate documents by banded MinHash and odd sketches.

A document is its set of distinct five-word shingles.  MinHash samples of the set are
grouped into bands; documents that agree in a band are candidates.  Many more samples of each
candidate are folded into a parity bitmap, the odd sketch: the more bits two bitmaps differ in,
the less similar the sets, and near the top of the scale this estimate is precise, so most
false candidates go without a look at their sets.  What remains is confirmed on the full sets.

Documents with the same set are handled as one.  Each band first chooses the set whose bands are
the most common, which in a group of near copies is the one that most resembles the others, then
one at random, and every set is compared with the most similar of those chosen for it; sets that
links connect by then are not compared again.  A group of n near copies so costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import parts
from vitalspark.llm.components import components
from vitalspark.llm.names import unused
from vitalspark.llm.scratch import saved
from vitalspark.llm.words import mix, shingles

# 32 bands of 5: at similarity 0.75 a pair misses all bands once in 5,000 times, at 0.8 once in 300,000.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_SAMPLES, SKETCH_BITS = 1024, 2048
TURNS = 2
_TIMES = mix(np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLUS = mix(np.arange(10_001, SKETCH_SAMPLES + 10_001, dtype=np.uint64)).astype(np.uint32)
_SAMPLE = np.arange(SKETCH_SAMPLES, dtype=np.uint64) << np.uint64(32)
_ROW = mix(np.arange(20_001, 20_001 + ROWS, dtype=np.uint64)) | np.uint64(1)
_BAND = np.arange(BANDS, dtype=np.uint64)

_SIGNED = "row long, n_shingles long, set string, bands array<long>"
_SETS = "row long, n_shingles long, sketch array<long>, shingles array<long>"


def minhash(hashes: np.ndarray, samples: int) -> np.ndarray:
    """The least value of each of the first ``samples`` hash functions over a set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(samples, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512, None] * _TIMES[:samples] + _PLUS[:samples]).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each bit, as 64-bit words."""
    bits = np.bincount((mix(_SAMPLE | samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def differing_bits(similarity: float) -> float:
    """Expected bits in which the odd sketches of two sets of this similarity differ."""
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SKETCH_SAMPLES * (1 - similarity)))


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in chain.from_iterable(map(parts, batches)):
        signed = []
        for row, text in zip(batch["row"], batch["text"]):
            found = shingles(text)
            if not len(found):
                signed.append((row, 0, None, None))
                continue
            samples = minhash(found, SAMPLES)
            keys = mix((samples.reshape(BANDS, ROWS) * _ROW).sum(axis=1, dtype=np.uint64) + _BAND)
            signed.append((row, len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), keys.view(np.int64)))
        yield pd.DataFrame(signed, columns=["row", "n_shingles", "set", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in chain.from_iterable(map(parts, batches)):
        sets = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame({"row": batch["row"], "n_shingles": [len(s) for s in sets],
                            "sketch": [odd_sketch(minhash(s, SKETCH_SAMPLES)) for s in sets],
                            "shingles": [s.view(np.int64) for s in sets]})


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    # ``a`` is joined first, so that the set of a ``b`` that many pairs share is not carried along.
    first = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = first.join(sets.select(F.col("row").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    percent = round(similarity * 100)
    return (both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns all rows and columns of ``docs`` with ``n_shingles``, ``component_id`` (the least id
    that links lead to, its own included), ``kept`` (whether it is that document) and ``chosen``
    (true for exactly one row of each group); columns of these names are replaced.
    ``similarity`` counts in whole percent.  Texts of one to four words are one shingle; missing
    texts and those without words link with nothing.  Repeated rows are copies with the same id.
    Rows without an id take part in groups; a group without any id has none.
    """
    own = docs.drop("n_shingles", "component_id", "kept", "chosen")
    number = unused(own, "_row")
    whole = saved(own.withColumn(number, F.monotonically_increasing_id()), "documents")
    rows = whole.select(F.col(number).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(rows.select("row", "text").mapInPandas(_sign, _SIGNED), "signatures")
    classes = saved(signed.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("first")), "sets")
    firsts = signed.join(classes.select(F.col("first").alias("row")), "row", "left_semi")

    band = firsts.select("row", F.explode("bands").alias("band"))
    common = band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    candidates = saved(band.join(common, "band").groupBy("row")
                       .agg(F.sum("n").alias("popular"), F.collect_list("band").alias("bands")), "candidates")
    shared = candidates.select("row", "popular", F.explode("bands").alias("band"))
    # The candidates grow with the corpus, so they are never broadcast, however few a corpus has.
    sets = saved(rows.select("row", "text").join(candidates.select("row").hint("merge"), "row", "left_semi")
                 .mapInPandas(_sets, _SETS), "shingles")
    sketches = sets.select("row", "n_shingles", "sketch")

    # Five standard deviations of the share of equal samples, which are four of the bits, so that similar pairs stay.
    most = differing_bits(max(0.0, similarity - 5 * (similarity * (1 - similarity) / SKETCH_SAMPLES) ** 0.5))
    bits = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    alike = ((bits <= most) & (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * round(similarity * 100))
             & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * round(similarity * 100)))

    # First each set with the most similar of the sets that its bands choose.
    links, grouped = None, shared.withColumn("component", F.col("row"))
    for turn in range(TURNS):
        first = F.xxhash64("row", "band") if turn else F.col("popular")
        draw = F.struct(first.alias("first"), F.col("row").alias("chosen"), F.col("component").alias("its"))
        choice = grouped.groupBy("band").agg(F.max(draw).alias("draw")).select("band", "draw.chosen", "draw.its")
        near = (grouped.join(choice, "band").where("component <> its").select("row", "chosen").distinct()
                .join(sketches.alias("x"), "row")
                .join(sketches.withColumnRenamed("row", "chosen").alias("y"), "chosen")
                .where(alike).groupBy("row").agg(F.min_by("chosen", F.struct(bits, "chosen")).alias("chosen")))
        found = _confirmed(near.select(F.col("row").alias("a"), F.col("chosen").alias("b")), sets, similarity)
        links = saved(found.union(group.select("node", "component")) if links else found, "links")
        group = saved(components(links), "groups")
        grouped = (shared.join(group, F.col("row") == F.col("node"), "left")
                   .select("row", "popular", "band", F.coalesce("component", "row").alias("component")))

    # Then all pairs of a band that these links don't connect yet, each in the least band that it shares.
    open_bands = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("band"))
    rest = saved(grouped.drop("popular").join(open_bands, "band", "left_semi")
                 .join(candidates.select("row", "bands"), "row").join(sketches, "row"), "open-bands")
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    more = (rest.alias("x").join(rest.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & alike & once)
            .select(F.col("x.row").alias("a"), F.col("y.row").alias("b")))
    links = saved(_confirmed(more, sets, similarity).union(group.select("node", "component")), "links")
    group = components(links)

    group_of_set = (classes.join(group, F.col("first") == F.col("node"), "left")
                    .select("set", F.coalesce("component", "first").alias("group")))
    placed = saved(signed.select("row", "n_shingles", "set").join(group_of_set, "set", "left")
                   .select("row", "n_shingles", F.coalesce("group", "row").alias("group"))
                   .join(rows.select("row", "id"), "row"), "placed")
    # Written first: Spark can split a large group only where two plain shuffles meet.
    chosen = saved(placed.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")), "chosen")
    judged = placed.join(chosen, "group").select(
        F.col("row").alias(number), "n_shingles", F.col("first.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"), (F.col("row") == F.col("first.row")).alias("chosen"))
    return whole.join(judged, number).select(*own.columns, "n_shingles", "component_id", "kept", "chosen")
