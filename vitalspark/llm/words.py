"""Words of a text and 64-bit hashes of words and word shingles, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers of the shingle hash, one for each of the five word positions and
# one for the count of words in a text that is shorter than a shingle.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)
SHINGLE = len(_PLACES)


def words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case.

    Bytes methods touch ASCII only, so other letters and spaces stay as they are.
    """
    return text.encode("utf-8").lower().split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct five-word shingles, sorted.

    A text of one to four words has one shingle, its whole sequence of words; a text
    without words, an empty or a missing one has none.
    """
    h = word_hashes(words(text)) if text else np.empty(0, np.uint64)
    n = len(h)
    if not n:
        return h
    if n < SHINGLE:
        return mix((h * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
    spans = n - SHINGLE + 1
    total = np.zeros(spans, np.uint64)
    for i, place in enumerate(_PLACES):
        total += h[i:i + spans] * place
    return np.unique(mix(total))
