"""Remove lines that repeat an earlier line of the corpus, up to one edited word.

Equal lines are found by a hash of their words, however short they are.  An edited word says
little about short lines, so only lines of enough words are also compared up to one edit.  Two lines are one edit apart when inserting, deleting or replacing one word makes them equal.
Then they are equal after leaving out at most one word each, so every line emits the hashes of
all its variants with one word left out, and of itself, and equal variants are joined.  Lines
that are one edit apart also share their first or last words; only lines that share such an
end with another line emit variants, which spares the rest of the corpus.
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
from vitalspark.llm.names import unused
from vitalspark.llm.scratch import saved
from vitalspark.llm.words import mix, word_hashes, words

MIN_WORDS = 8
LINES_AT_ONCE = 2000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _accumulated(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, _BASE, np.uint64)]), dtype=np.uint64)


_FIRST_POWERS = _accumulated(4096)


def _powers(n: int) -> np.ndarray:
    return _FIRST_POWERS[:n] if n <= len(_FIRST_POWERS) else _accumulated(n)


def variants(hashes: np.ndarray) -> np.ndarray:
    """Hash of a line's words in order, then its hash without the first word, the second, and so on."""
    total = np.cumsum(hashes * _powers(len(hashes)), dtype=np.uint64)
    before = np.concatenate([[np.uint64(0)], total[:-1]])
    return mix(np.concatenate([total[-1:], before + (total[-1] - total) * _INVERSE]))


def ends(hashes: np.ndarray) -> list[int]:
    """Hashes of the line's first and last words, one or two of each.

    Their number is the greatest power of two that is at most half of the line's other words, so
    that an edit outside them leaves them whole; a line one word shorter may count by a lower one.
    """
    found = []
    for n in {1 << ((len(hashes) - short) // 2).bit_length() - 1 for short in (1, 2)}:
        powers = _powers(n)
        found += [np.dot(hashes[:n], powers) ^ _START, np.dot(hashes[-n:], powers) ^ _END]
    return mix(np.array(found, np.uint64)).view(np.int64).tolist()


def _hashed_lines(text: str | None, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Word hashes of the lines, or those ``wanted``, that have words."""
    for number, line in enumerate(text.split("\n") if text else ()):
        found = words(line) if wanted is None or number in wanted else ()
        if found:
            yield number, word_hashes(found)


def _scan_lines(least: int):
    """Every line that has words, with their hash; those of enough words also have the hashes of their ends."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable(map(parts, batches)):
            found = [(id_, print_, number, xxhash.xxh3_128_hexdigest(h.tobytes()), ends(h) if len(h) >= least else [])
                     for id_, print_, text in zip(batch["id"], batch["print"], batch["text"])
                     for number, h in _hashed_lines(text)]
            yield pd.DataFrame(found, columns=["id", "print", "line", "whole", "ends"])
    return run


def _emit_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The variants of the lines listed in ``lines``.

    ``gap`` is the place of the word left out, -1 for the line itself, which also has its text.
    """
    for batch in chain.from_iterable(map(parts, batches)):
        found = []
        for id_, print_, text, lines in zip(batch["id"], batch["print"], batch["text"], batch["lines"]):
            wanted, all_lines = set(lines), text.split("\n")
            found += [(id_, print_, number, all_lines[number], variants(h).view(np.int64))
                      for number, h in _hashed_lines(text, wanted)]
        for at in range(0, len(found), LINES_AT_ONCE):
            id_, print_, number, said, keys = zip(*found[at:at + LINES_AT_ONCE])
            count = np.array([len(k) for k in keys])
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            table = pd.DataFrame({"id": id_, "print": print_, "line": number, "said": said}).loc[np.repeat(np.arange(len(count)), count)]
            yield table.assign(said=table["said"].where(place == 0, None), variant=np.concatenate(keys), gap=place - 1)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one inserted, deleted or replaced word makes two lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    same = next((i for i in range(n) if a[i] != b[i]), n)
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _repeats(docs: DataFrame, least: int) -> DataFrame:
    """The lines to remove: (id, print, lines), a row for each document that has any."""
    id_type = docs.schema["id"].dataType.simpleString()
    at = F.struct("id", "print", "line")
    lines = saved(docs.select("id", "print", "text").mapInPandas(_scan_lines(least), f"id {id_type}, print long, line int, whole string, ends array<long>"), "lines")
    firsts = saved(lines.groupBy("whole").agg(F.min(F.struct("id", "print", "line", "ends")).alias("first"))
                   .select("whole", "first.*"), "first-lines")

    end = firsts.select("id", "print", "line", F.explode("ends").alias("end"))
    shared = end.groupBy("end").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (end.join(shared, "end", "left_semi").groupBy(F.struct("id", "print").alias("doc"))
              .agg(F.collect_set("line").alias("lines")))
    edited = saved(docs.withColumn("doc", F.struct("id", "print")).join(wanted, "doc").drop("doc")
                   .mapInPandas(_emit_variants, f"id {id_type}, print long, line int, variant long, gap int, said string"), "variants")

    # Lines that lack the same word in the same place are one edit apart, and so is a line from
    # every line that becomes equal to it by leaving out a word.
    variant = edited.select("variant", "gap", at.alias("at"))
    met = (variant.groupBy("variant").agg(F.min("at").alias("low"), F.max("at").alias("high"),
                                          F.min(F.when(F.col("gap") < 0, F.col("at"))).alias("itself"),
                                          F.min(F.when(F.col("gap") >= 0, F.col("at"))).alias("longer"))
           .where("low < high").drop("low", "high"))
    meeting = saved(variant.join(met, "variant"), "meeting")
    same_gap = meeting.groupBy("variant", "gap").agg(F.min("at").alias("alike"))
    earlier = F.when(F.col("gap") < 0, F.col("longer")).otherwise(F.least("alike", "itself"))
    pairs = (meeting.join(same_gap, ["variant", "gap"]).select("at", earlier.alias("earlier")).where("earlier < at")
             .groupBy("at").agg(F.min("earlier").alias("earlier")))

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(words(x), words(y)) for x, y in zip(a, b)], dtype=bool)

    said = edited.where("gap < 0").select(at.alias("at"), "said")
    near = (pairs.join(said, "at").join(said.select(F.col("at").alias("earlier"), F.col("said").alias("before")), "earlier")
            .where(confirmed("said", "before")).select("at", F.lit(True).alias("near")))
    judged = (firsts.select("whole", at.alias("at")).join(near, "at", "left")
              .select("whole", F.col("at").alias("first"), F.coalesce("near", F.lit(False)).alias("near")))
    return (lines.select("id", "print", "line", "whole").join(saved(judged, "judged"), "whole")
            .where(F.col("near") | (F.col("first") < at))
            .groupBy(F.struct("id", "print").alias("doc")).agg(F.collect_set("line").alias("lines")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep of all lines that are equal or one word edit apart only the earliest.

    Earlier means a smaller id, then a smaller line number; missing ids come first.  A line goes
    if any earlier line is that close.  Lines of fewer than ``min_words`` words go only if they
    are equal to an earlier one, and lines without words always stay.  Upper case of A-Z and the
    width of white space don't count.  Returns all rows and columns with
    the shortened text and ``lines_removed``.  Missing texts stay missing; a text may become empty.
    Rows repeated with id and text are one document, and all keep the same lines.
    """
    own = docs.drop("lines_removed")
    keyed = own.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    gone = _repeats(keyed, min_words)
    doc, lines = unused(own, "_doc"), unused(own, "_lines")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(lines, i)), "\n")
    whole = own.withColumn(doc, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print")))
    return (whole.join(gone.select(F.col("doc").alias(doc), F.col("lines").alias(lines)), doc, "left")
            .withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(left))
            .select(*own.columns, F.coalesce(F.size(lines), F.lit(0)).alias("lines_removed")))
