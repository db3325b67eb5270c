"""Repeated passages against brute force on small texts made up for the test."""

import collections
import random

import pytest

from vitalspark.llm.repeated_passages import remove_repeated_passages, representative_lengths

COLUMNS = "doc_id long, text string, key string, body string, doc string, repeats string"


def brute_force(texts, passage):
    bodies = [(t or "").encode() for t in texts]
    starts = collections.Counter(b[i:i + passage] for b in bodies for i in range(len(b) - passage + 1))
    for b in bodies:
        cut = bytearray(len(b))
        for i in range(len(b) - passage + 1):
            if starts[b[i:i + passage]] > 1:
                cut[i:i + passage] = b"\1" * passage
        runs = [(i, next((j for j in range(i, len(b)) if not cut[j]), len(b)))
                for i in range(len(b)) if cut[i] and (not i or not cut[i - 1])]
        yield runs, bytes(x for x, gone in zip(b, cut) if not gone)


def sample_texts(seed):
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choices("abé \n", k=n))
    shared = [fresh(n) for n in (30, 45, 60, 61, 150, 700)]
    texts = [None, "", "a", "b" * 59, "c" * 60, "d" * 61, "e" * 500, "ha " * 90, fresh(900), fresh(60)]
    for _ in range(40):
        texts.append("".join(fresh(rng.choice((0, 1, 20, 200))) + rng.choice(shared)[rng.randint(0, 9):] for _ in range(rng.randint(1, 4))))
    for text in texts[10:20]:  # near copies: a letter changed here and there
        changed = list(text)
        for _ in range(3):
            changed[rng.randrange(len(changed))] = "x"
        texts.append("".join(changed))
    return texts + texts[10:14]


@pytest.mark.parametrize("passage", [60, 7])
def test_repeats_match_brute_force(spark, passage):
    texts = sample_texts(passage)
    rows = [(i, t, "k", "b", "d", "r") for i, t in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, COLUMNS), passage).collect()
    assert len(found) == len(rows)
    expected = list(brute_force(texts, passage))
    for row in found:
        assert ([tuple(r) for r in row.repeats], bytes(row.kept)) == expected[row.doc_id], row.doc_id
        assert (row.text, row.key, row.body, row.doc) == (texts[row.doc_id], "k", "b", "d")


def test_a_text_longer_than_one_piece(spark):
    rng = random.Random(1)
    unique = rng.randbytes(1_200_000).hex()
    text = unique[:1_048_300] + "-" + unique[7_000:7_500] + "-" + unique[1_048_300:]
    row = remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.repeats] == [(7_000, 7_500), (1_048_301, 1_048_801)]


def test_no_texts(spark):
    assert remove_repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0


def test_representatives_grow_to_the_passage():
    assert representative_lengths(400) == [134, 347, 390, 400]
    assert representative_lengths(7) == [7]
