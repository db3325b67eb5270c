"""Passages of a fixed length that stand in the corpus more than once, by prefix doubling.

Every string gets a number, its name: the name of a string of 2n bytes comes from the pair of
names of its halves, so names of growing length are found by doubling, and equal strings have
equal names.  Spark sorts the names and drops places whose string is unique; the rest go on with
longer strings until they are unique or as long as the passages looked for.

A row for every byte of a corpus would be many times its size, so neighbouring places share one.
Each passage is represented by the least name of a shorter string within it.  Neighbouring
passages mostly have the same representative, and equal passages always do, wherever they stand.
A row is such a stretch of passages, with the name of its representative and a digest of all its bytes:

* no other stretch has that name: none of its passages is repeated;
* another stretch has the same digest: all of them are;
* else some may be, and the stretch is taken apart again with longer representatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.scratch import saved
from vitalspark.llm.words import mix

PASSAGE = 400
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_STRETCHES = "key binary, at long, first long, last long, name long, digest long"


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * _FACTOR + right
    return both ^ (both >> np.uint64(29))


def names(body: np.ndarray, length: int) -> np.ndarray:
    """The name of the string of ``length`` bytes that begins at each place."""
    found, span = _BYTE[body], 1
    while 2 * span <= length:
        found, span = _pair(found[:-span], found[span:]), 2 * span
    rest = length - span
    return _pair(found[:-rest], found[rest:]) if rest else found


def least_places(found: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` neighbouring names stands, the first of equal ones."""
    marked = (found & ~_PLACE) | np.arange(len(found), dtype=np.uint64)
    blocks = np.append(marked, np.full(-len(marked) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(found) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & _PLACE).astype(np.int64)


def representative_lengths(passage: int) -> list[int]:
    """Growing lengths of the representatives, the passage's own last."""
    lengths, left = [], passage * 2 // 3
    while left > 8:
        lengths.append(passage - left)
        left //= 5
    return [*lengths, passage]


def _pieces(batches: Iterator[pd.DataFrame], passage: int) -> Iterator[list[tuple]]:
    """Lists of (key, at, place, bytes) of about a megabyte; a long body is cut, with every passage in one piece."""
    held, size = [], 0
    for batch in batches:
        for key, at, body in zip(batch["key"], batch["at"], batch["body"]):
            for cut in range(0, len(body) - passage + 1, _AT_ONCE):
                piece = body[cut:cut + _AT_ONCE + passage - 1]
                held.append((key, at, at + cut, piece))
                size += len(piece)
                if size >= _AT_ONCE:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _find_stretches(passage: int, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _pieces(batches, passage):
            keys, at, place, bodies = zip(*held)
            joined = b"".join(bodies)
            sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
            ends = sizes.cumsum()
            found = names(np.frombuffer(joined, np.uint8), length)
            starts = np.flatnonzero(np.arange(len(joined)) + passage <= np.repeat(ends, sizes))
            chosen = least_places(found, passage - length + 1)[starts]
            breaks = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)))
            first, last = starts[breaks], starts[np.append(breaks[1:], len(starts)) - 1]
            piece = np.searchsorted(ends, first, "right")
            moved = (np.array(place) - ends + sizes)[piece]
            digests = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (last + passage).tolist())]
            yield pd.DataFrame({"key": np.array([*keys, None], object)[piece], "at": np.array(at)[piece],
                                "first": first + moved, "last": last + moved, "name": found[chosen[breaks]].view(np.int64),
                                "digest": np.array(digests, np.uint64).view(np.int64)})
    return find


def repeated_stretches(bodies: DataFrame, passage: int) -> DataFrame:
    """Where repeated passages begin: (key, first, last), places counted in bytes.

    ``bodies`` has (key, at, body): the bytes of a text from place ``at`` on.  Texts of one key are equal.
    """
    repeated = None
    for length in representative_lengths(passage):
        stretches = saved(bodies.mapInPandas(_find_stretches(passage, length), _STRETCHES), "stretches")
        # Written before they are joined: Spark can split a very common name only where two plain shuffles meet.
        common = saved(stretches.groupBy("name").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                       .where("n > 1").select("name", (F.col("low") < F.col("high")).alias("mixed")), "common-names")
        shared = saved(stretches.join(common, "name"), "shared-names")
        mixed = shared.where("mixed")
        kinds = saved(mixed.groupBy("name", "digest")
                      .agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "first", "last")).alias("one")), "kinds")
        alike = (shared.where("not mixed")
                 .unionByName(mixed.join(kinds.where("n > 1").select("name", "digest"), ["name", "digest"]))
                 .select("key", "first", "last"))
        repeated = repeated.union(alike) if repeated else alike
        if length < passage:
            # One stretch of each kind goes on; of those that are repeated as a whole, so that others are compared with it.
            part = F.substring("body", (F.col("first") - F.col("at") + 1).cast("int"), (F.col("last") - F.col("first") + passage).cast("int"))
            bodies = saved(bodies.join(kinds.select("one.*"), ["key", "at"])
                           .select("key", F.col("first").alias("at"), part.alias("body")).dropDuplicates(["key", "at"]), "open-stretches")
    return repeated


def _cut(passage: int):
    @F.pandas_udf("repeats array<struct<start: long, end: long>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for bodies, found in batches:
            rows, size = [], 0
            for body, stretches in zip(bodies, found):
                repeats = []
                for first, last in sorted((s["first"], s["last"]) for s in stretches) if stretches is not None else ():
                    if repeats and first <= repeats[-1]["end"]:
                        repeats[-1]["end"] = max(repeats[-1]["end"], last + passage)
                    else:
                        repeats.append({"start": first, "end": last + passage})
                edges = [0, *(edge for r in repeats for edge in (r["start"], r["end"])), len(body)]
                rows.append((repeats, b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                size += len(body)
                if size >= _AT_ONCE:
                    yield pd.DataFrame(rows, columns=["repeats", "kept"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["repeats", "kept"])
    return cut.asNondeterministic()  # So that a filter on the result doesn't cut the text a second time.


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE, text_col: str = "text") -> DataFrame:
    """Find and cut every byte of a text that lies in a passage standing anywhere else too.

    A passage is any string of ``passage`` bytes of a text's UTF-8 form.  All its occurrences
    count, in the same text and overlapping ones too, and all are cut, the first included.
    Returns all rows and columns of ``docs`` with ``repeats`` (the cut runs: start and end, in bytes,
    end exclusive, in order and apart from each other) and ``kept`` (the remaining bytes, which may
    begin or end within a character); columns of these names are replaced.  Missing and empty
    texts have no repeats and nothing kept; shorter texts than a passage stay whole; repeated
    rows are repeated texts, so all of them are cut.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("repeats", "kept")]
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # A digest names a text, so that nothing depends on the order in which rows are read.
    keyed = (docs.select(F.struct(*own).alias("doc"), body.alias("body"))
             .withColumn("key", F.substring(F.unhex(F.sha2("body", 256)), F.lit(1), F.lit(16))))
    bodies = keyed.where(F.length("body") >= passage).select("key", F.lit(0).cast("long").alias("at"), "body")
    found = saved(repeated_stretches(bodies, passage).groupBy("key")
                  .agg(F.collect_set(F.struct("first", "last")).alias("found")), "repeated")
    return (keyed.join(found, "key", "left").select("doc", _cut(passage)("body", "found").alias("cut"))
            .select("doc.*", "cut.repeats", "cut.kept"))
