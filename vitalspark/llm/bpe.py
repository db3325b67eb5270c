"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The words of a batch of texts are merged together: an index holds, for each rank of the
merge table, all places in the batch where its pair stands.  Ranks are applied in
ascending order; each merge touches only its own places and enters the pairs that it
makes.  Words met before are taken from a bounded store.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary's tokenizer cuts a text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORDS_HELD = 600_000
TEXTS_AT_ONCE = 256
PAIR = 20  # bits for the second token of a pair
_NONE = np.empty(0, np.int32)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.table = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.first = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {vocab[a] << PAIR | vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        first = self.first.tolist()
        self.byte_rank = np.array([[self.rank.get(a << PAIR | b, -1) for b in first] for a in first], np.int32)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.held: dict[str, bytes] = {}

    def _index(self, raw: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """For each rank, all places in the batch where its pair of bytes stands, in order."""
        ranks = np.append(self.byte_rank[raw[:-1], raw[1:]], -1)
        ranks[ends] = -1
        places = np.flatnonzero(ranks >= 0)
        places = places[np.argsort(ranks[places], kind="stable")]
        active, begins = np.unique(ranks[places], return_index=True)
        places = places.tolist()
        return {r: places[a:b] for r, a, b in zip(active.tolist(), begins.tolist(), [*begins[1:].tolist(), len(places)])}

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as 32-bit integers, all words merged together."""
        if not words:
            return []
        coded = [w.encode() for w in words]
        raw = np.frombuffer(b"".join(coded), np.uint8)
        stops = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        starts, n = np.append(0, stops[:-1]), len(raw)
        places = self._index(raw, stops - 1)
        # Each token's neighbours in its word; place n stands for none.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[stops - 1], before[starts] = n, n
        ids, after, before, rank = [*self.first[raw].tolist(), -1], after.tolist(), before.tolist(), self.rank.get
        active = list(places)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            left, right, whole = self.merged[r]
            for i in sorted(places.pop(r)):
                j = after[i]
                if ids[i] != left or ids[j] != right:
                    continue
                ids[i], ids[j] = whole, -2
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                new = rank(ids[h] << PAIR | whole)
                if new is not None:
                    if new in places:
                        places[new].append(h)
                    else:
                        places[new] = [h]
                        heapq.heappush(active, new)
                new = rank(whole << PAIR | ids[k]) if k < n else None
                if new is not None:
                    if new in places:
                        places[new].append(i)
                    else:
                        places[new] = [i]
                        heapq.heappush(active, new)
        left = np.array(ids[:n], np.int32)
        alive = left >= 0
        tokens = left[alive].tobytes()
        cuts = [0, *(np.cumsum(alive)[stops - 1] * 4).tolist()]
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]

    def _parts(self, text: str) -> list[str]:
        if self.split is None or not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts = self.split.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORDS.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers; a missing text counts as empty."""
        cut = [self._parts(t) if t else [] for t in texts]
        seen = set().union(*cut)
        new = [w for w in seen if w not in self.held]
        if len(self.held) + len(new) > WORDS_HELD:
            self.held, new = {}, list(seen)
        self.held.update(zip(new, self.merge(new)))
        self.held.update({s: np.int32(i).tobytes() for s, i in self.special.items()})
        return [b"".join(map(self.held.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; those outside the vocabulary are left out."""
        known = ids[(ids >= 0) & (ids < len(self.table))]
        return b"".join(map(self.table.__getitem__, known.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _bpe(vocabulary: str) -> Bpe:
    """One for each Python process, so that tasks share the words met before."""
    return Bpe(vocabulary)


def _add(docs: DataFrame, name: str, kind: T.DataType, make) -> DataFrame:
    """Add the column that ``make()`` computes from record batches, a few texts at a time."""
    own = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = make()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, column(part)], names=[*part.schema.names, name])

    return own.mapInArrow(run, T.StructType([*own.schema.fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row, for its whole text.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the JSON form of the tokenizers
    library, read on the driver.  Special tokens in a text become their ids.  A missing or
    empty text has no ids.  An existing ``token_ids`` column is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def make():
        bpe = _bpe(vocabulary)

        def column(part: pa.RecordBatch) -> pa.Array:
            found = bpe.encode(part.column(text_col).to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        return column

    return _add(docs, "token_ids", T.ArrayType(T.IntegerType()), make)


def decode(encoded: DataFrame, vocabulary_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; missing ids give an empty text.

    Ids outside the vocabulary are left out.  An existing ``decoded`` column is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def make():
        bpe = _bpe(vocabulary)

        def column(part: pa.RecordBatch) -> pa.Array:
            return pa.array([bpe.decode(ids.values.drop_null().to_numpy(zero_copy_only=False) if ids.is_valid else _NONE)
                             for ids in part.column(ids_col)], pa.string())
        return column

    return _add(encoded, "decoded", T.StringType(), make)
