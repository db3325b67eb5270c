"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A sequence of three letters is bound into
one vector by rotating each letter's vector by its place and multiplying them; a text is
the sum of the vectors of all its sequences, and a language the sum of its texts.  A text
gets the language whose vector has the greatest cosine with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.names import unused

UNKNOWN = "und"
DIMENSIONS = 1024
_SPACE = ord(" ")
_SEQUENCES_HELD = 40_000


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


class SequenceVectors:
    """Vectors of three-letter sequences, made when first met and held up to a bound."""

    def __init__(self):
        self.letters: dict[int, np.ndarray] = {}
        self.clear()

    def clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.table = np.empty((_SEQUENCES_HELD, DIMENSIONS), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1
        return self.letters[code]

    def _row(self, sequence: int) -> int:
        row = self.rows[sequence] = len(self.rows)
        first, second, third = (self._letter(sequence >> s & 0x1FFFFF) for s in (42, 21, 0))
        self.table[row] = np.roll(first, 2) * np.roll(second, 1) * third
        return row

    def full(self, more: int) -> bool:
        return len(self.rows) + more > _SEQUENCES_HELD

    def of(self, sequences: np.ndarray) -> np.ndarray:
        """Table rows of the sequences, which must fit in."""
        found = list(map(self.rows.get, sequences.tolist()))
        if None in found:
            found = [self._row(s) if row is None else row for s, row in zip(sequences.tolist(), found)]
        return np.array(found, np.int64)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Distinct three-letter sequences of a text with their counts; None without a letter.

    Letters are taken in lower case, and all that stands between two words is one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le") if text else b"", np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, _SPACE)[letter | np.append(True, letter[:-1])]
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def _total(vectors: SequenceVectors, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the sequences' vectors, in pieces that fit in the table."""
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(found), _SEQUENCES_HELD // 4):
        part = slice(at, at + _SEQUENCES_HELD // 4)
        if vectors.full(len(found[part])):
            vectors.clear()
        rows = vectors.of(found[part])
        total += counts[part].astype(np.float32) @ vectors.table[rows].astype(np.float32)
    return total


def _bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One vector for each language of a partition."""
    vectors, totals = SequenceVectors(), {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            if found := sequences(text):
                total = _total(vectors, *found)
                totals[lang] = totals.get(lang, 0) + total / np.linalg.norm(total)
    if totals:  # A partition may have no text with a language.
        yield pd.DataFrame({"lang": list(totals), "total": list(totals.values())})


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit vectors of all languages in ``docs``, from every row that has text and language.

    Every text counts alike, however long.  Only one vector per language reaches the driver.
    """
    sums = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInPandas(_bundle, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    profiles = {}
    for lang, rows in sums.groupby("lang"):
        total = rows.sort_values("place")["value"].to_numpy()
        profiles[lang] = total / max(np.linalg.norm(total), 1e-12)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_sequences`` to every row; whole texts are read.

    ``lang_sequences`` counts the different three-letter sequences that the score rests on.
    A missing text or one without a letter gets ``und``, 0 and 0, as does every text when no
    language was learnt.  Columns of these names are replaced.
    """
    names = sorted(profiles)
    table = np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang string, score double, sequences int")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = SequenceVectors()
        for texts in batches:
            judged = []
            for text in texts:
                found = sequences(text) if names else None
                if not found:
                    judged.append((UNKNOWN, 0.0, 0))
                    continue
                total = _total(vectors, *found)
                cosines = table @ total / max(np.linalg.norm(total), 1e-12)
                best = int(cosines.argmax())
                judged.append((names[best], float(min(1, max(0, cosines[best]))), len(found[0])))
            yield pd.DataFrame(judged, columns=["lang", "score", "sequences"])

    own = docs.drop("lang_pred", "lang_score", "lang_sequences")
    judged = unused(own, "_judged")
    # Said to be nondeterministic, a text is judged once, even if a filter on the result follows.
    return (own.withColumn(judged, judge.asNondeterministic()(text_col))
            .select(*own.columns, F.col(f"{judged}.lang").alias("lang_pred"), F.col(f"{judged}.score").alias("lang_score"),
                    F.col(f"{judged}.sequences").alias("lang_sequences")))
